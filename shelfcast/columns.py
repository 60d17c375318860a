"""Column names and labels shared by all jobs."""

SERIES_KEY = ["store_id", "item_id"]
ROW_KEY = [*SERIES_KEY, "date"]

FIRST_EVENT_COLUMNS = ["event_name_1", "event_type_1"]
SECOND_EVENT_COLUMNS = ["event_name_2", "event_type_2"]

# Calendar attributes that are encoded across all series in the research feature matrix.
POOLED_CATEGORICAL_COLUMNS = ["year", "month", "wday", "weekday", *FIRST_EVENT_COLUMNS]

# A production model target-encodes these per series and one-hot encodes the event name.
SERIES_CATEGORICAL_COLUMNS = ["month", "wday", "weekday"]
EVENT_COLUMN = "event_name_1"

NO_EVENT = "No_event"
UNKNOWN = "unknown"
ALL = "all"
