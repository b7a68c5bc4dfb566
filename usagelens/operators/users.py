"""Who ran a session: real users in place of 'self'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The user of an event whose person is not known.
SELF = "self"


def known_user(email: Column | str) -> Column:
    """The e-mail as it stands, or 'self' when it is missing or empty."""
    c = F.col(email) if isinstance(email, str) else email
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(SELF))


def with_session_user(df: DataFrame, users: DataFrame, session: str = "session_id") -> DataFrame:
    """Add `user`: the sign-in log's e-mail for the session named in column `session`, else 'self'.

    `users` has `session_id, user_email`; rows equal in `session_id` are copies and
    multiply nothing.
    """
    known = users.dropDuplicates(["session_id"]).select(
        F.col("session_id").alias(session), known_user("user_email").alias("user")
    )
    return df.join(known, session, "left").withColumn("user", F.coalesce("user", F.lit(SELF)))
