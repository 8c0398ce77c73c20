"""Constants of the alert and splitter jobs; every job takes them as defaults."""

# Width of the tumbling analysis window of the alert job.
WINDOW = "15 minutes"
WINDOW_MICROS = 15 * 60 * 1_000_000

# Grace period of a windowed stream with no explicit grace: one day minus the
# window size, 1,425 minutes. Records whose window ended this long before the
# stream time are dropped as late.
GRACE_MICROS = 24 * 60 * 60 * 1_000_000 - WINDOW_MICROS
GRACE = "1425 minutes"

# Alert code and message of the multi-country rule, exactly as published
# ("counties" is part of the published text).
ALERT_CODE = 12
ALERT_MESSAGE = "Two transactions from different counties in short time succession"

# Separator of the splitter.
SPLIT_SEPARATOR = ","

# Topic names and the registry subjects of their values.
TOPIC_USERS = "users"
TOPIC_USERS_REKEYED = "users_rekeyed"
TOPIC_TRANSACTIONS = "transactions"
TOPIC_ALERTS = "alerts"
TOPIC_SPLITTER_INPUT = "splitter-input"
TOPIC_SPLITTER_OUTPUT = "splitter-output"
AVRO_TOPICS = (TOPIC_TRANSACTIONS, TOPIC_USERS, TOPIC_USERS_REKEYED)


def subject_of(topic: str) -> str:
    """Registry subject of a topic's values."""
    return f"{topic}-value"
