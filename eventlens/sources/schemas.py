"""Schemas for the input feeds.

``seq`` is a row's sequence number in its feed's arrival order and breaks timestamp ties. It may
have gaps. ``epoch_s`` is the event time in whole seconds since the Unix epoch (UTC).
"""

LINES = "line STRING"
NUMBERED_LINES = "seq BIGINT, line STRING"
RECEIVED_LINES = "received_at TIMESTAMP, line STRING"

USER_BEHAVIOR = "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT"
LOGIN_EVENTS = (
    "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, epoch_s BIGINT"
)
ACCOUNT_REVIEWS = "user_id BIGINT, attacked BOOLEAN, held_out BOOLEAN"
ORDER_EVENTS = "seq BIGINT, order_id BIGINT, event_type STRING, epoch_s BIGINT"
TOPIC_RECORDS = (
    "topic STRING, partition_no INT, record_offset BIGINT, record_ts TIMESTAMP, "
    "record_key BINARY, record_value BINARY"
)

SCHEMAS_BY_TABLE = {
    "user_behavior": USER_BEHAVIOR,
    "behavior_lines": NUMBERED_LINES,
    "access_log_lines": NUMBERED_LINES,
    "sensor_lines": NUMBERED_LINES,
    "text_lines": NUMBERED_LINES,
    "login_events": LOGIN_EVENTS,
    "account_reviews": ACCOUNT_REVIEWS,
    "order_events": ORDER_EVENTS,
    "topic_records": TOPIC_RECORDS,
}
