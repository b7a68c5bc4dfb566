"""Issue-tracker task keys found in branch names, prompts and override files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's `\s` knows it: ASCII space and controls, every
# Unicode space separator, the line and paragraph separators, and U+FEFF.
WHITESPACE = r"[\s\p{Z}\x{FEFF}]"

# A Jira-style key such as PROJ-123: an upper-case letter, 1 to 9 upper-case
# letters or digits, a hyphen and digits, not glued to an ASCII word character.
DEFAULT_TASK_PATTERN = r"(?<![A-Za-z0-9_])([A-Z][A-Z0-9]{1,9}-[0-9]+)(?![A-Za-z0-9_])"

# An explicit marker, in any letter case: "#task KEY", "task: KEY" or "tarefa: KEY".
# No word boundary is required before it, so "subtask: ab-1x" names AB-1.
EXPLICIT_TASK_PATTERN = (
    r"(?i)(?:#" + WHITESPACE + r"*task|task" + WHITESPACE + r"*:|tarefa" + WHITESPACE + r"*:)"
    + WHITESPACE + r"*([A-Za-z][A-Za-z0-9]{1,9}-[0-9]+)"
)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_task_id(text: Column | str, pattern: str = DEFAULT_TASK_PATTERN) -> Column:
    """The task key named by `text`, only when it names exactly one distinct key.

    Matching is case-sensitive.  A pattern with a capturing group yields group 1,
    otherwise the whole match.  NULL or empty text gives NULL.
    """
    group = 1 if re.compile(pattern).groups >= 1 else 0
    found = F.array_distinct(F.regexp_extract_all(_as_col(text), F.lit(pattern), group))
    return F.when(F.size(found) == 1, F.get(found, 0))


def extract_explicit_task(text: Column | str) -> Column:
    """The key after the leftmost explicit marker, upper-cased; NULL without one."""
    key = F.regexp_extract(_as_col(text), EXPLICIT_TASK_PATTERN, 1)
    return F.upper(F.nullif(key, F.lit("")))


def trim_unicode(text: Column | str) -> Column:
    """`text` without leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_as_col(text), rf"^{WHITESPACE}+|{WHITESPACE}+$", "")


def first_word(text: Column | str) -> Column:
    """The first white-space separated word of already trimmed text; NULL when empty."""
    return F.nullif(F.regexp_extract(_as_col(text), rf"^[^\s\p{{Z}}\x{{FEFF}}]+", 0), F.lit(""))
