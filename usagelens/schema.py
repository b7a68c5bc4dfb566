"""Schemas and fixed vocabularies of the event table and the landed feeds."""

from pyspark.sql import types as T

# Kinds of producer accepted in the `source` column.
SOURCES = ("claude-code", "cursor", "other")

# Kinds of event accepted in the `event` column.
EVENT_KINDS = ("session_start", "prompt", "tool_use", "message", "productivity", "stop", "error")

# The four token counters; their sum is the "total tokens" of every report.
COUNTERS = ("tokens_in", "tokens_out", "cache_read", "cache_write")

# Columns of a stored event, in table order (the stored table adds `event_id` in front).
EVENT_COLUMNS = (
    "ts", "source", "session_id", "user", "event", "tool", "project", "task_id", "model",
    "tokens_in", "tokens_out", "cache_read", "cache_write", "cost_usd", "ext_id", "meta",
)

COST_TYPE = T.DecimalType(18, 8)

EVENT_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("tool", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("tokens_in", T.LongType()),
    T.StructField("tokens_out", T.LongType()),
    T.StructField("cache_read", T.LongType()),
    T.StructField("cache_write", T.LongType()),
    T.StructField("cost_usd", COST_TYPE),
    T.StructField("ext_id", T.StringType()),
    T.StructField("meta", T.StringType()),
])

STORED_EVENT_SCHEMA = T.StructType([T.StructField("event_id", T.LongType())] + EVENT_SCHEMA.fields)

# Columns that must be present for a row to be stored at all.
REQUIRED_COLUMNS = ("ts", "source", "session_id", "user", "event")

TRANSCRIPT_LINE_SCHEMA = T.StructType([
    T.StructField("transcript_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("hook_session_id", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
])

HOOK_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("cwd", T.StringType()),
    T.StructField("prompt", T.StringType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("generation_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("user_email", T.StringType()),
    T.StructField("workspace_roots", T.ArrayType(T.StringType())),
    T.StructField("branch", T.StringType()),
    T.StructField("task_file", T.StringType()),
])

SESSION_USER_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_email", T.StringType()),
])

TOKEN_USAGE_TYPE = T.StructType([
    T.StructField("inputTokens", T.LongType()),
    T.StructField("outputTokens", T.LongType()),
    T.StructField("cacheReadTokens", T.LongType()),
    T.StructField("cacheWriteTokens", T.LongType()),
])

USAGE_EVENT_TYPE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("conversationId", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("userEmail", T.StringType()),
    T.StructField("chargedCents", T.DecimalType(18, 6)),
    T.StructField("kind", T.StringType()),
    T.StructField("isHeadless", T.BooleanType()),
    T.StructField("tokenUsage", TOKEN_USAGE_TYPE),
])

USAGE_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pull_id", T.LongType()),
    T.StructField("pulled_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("owner_email", T.StringType()),
    T.StructField("usageEvents", T.ArrayType(USAGE_EVENT_TYPE)),
])

# Daily productivity counters as the feed names them, in feed order.
DAILY_COUNTER_FIELDS = (
    "totalLinesAdded", "totalLinesDeleted", "acceptedLinesAdded", "acceptedLinesDeleted",
    "totalApplies", "totalAccepts", "totalRejects", "totalTabsShown", "totalTabsAccepted",
    "chatRequests", "agentRequests", "composerRequests",
)

DAILY_ROW_TYPE = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("mostUsedModel", T.StringType()),
    ]
    + [T.StructField(name, T.LongType()) for name in DAILY_COUNTER_FIELDS]
)

DAILY_PAGE_SCHEMA = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("pulled_at", T.TimestampType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("data", T.ArrayType(DAILY_ROW_TYPE)),
])
