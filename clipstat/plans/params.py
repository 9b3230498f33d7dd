"""Default schedule parameters of the daily and weekly jobs.

The jobs run for a run day (``RUN_DAY``): the daily loads handle the day before it
(``LOAD_DAY``), the weekly ranking handles the Monday-Sunday week before the run
day's week.  Callers pass their own values; these defaults describe the run the
jobs are configured for.
"""

import datetime as _dt

RUN_DAY = _dt.date(2026, 11, 5)
# Two runs of the weekly ranking, a fortnight apart.
WEEKLY_RUN_DAYS = (RUN_DAY, RUN_DAY + _dt.timedelta(days=14))
LOAD_DAY = RUN_DAY - _dt.timedelta(days=1)

# Largest key set broadcast to restrict a large table before its aggregate
# (about 30 bytes per video id, so some 60 MB).
MAX_BROADCAST_KEYS = 2_000_000

# Weekly keyword ranking.
SLICE_DAYS = 7
MAX_MISSING_DAYS = 30
MIN_CLUSTER_USES = 5

# Weekly keyword table slices used by the related-word jobs and reports.
RANKED_SLICE = _dt.date(2026, 10, 25)
MAX_RELATED_RANK = 30_000
RELATED_TOP = 10
RELATED_MIN_USES = 5
VIEW_WEIGHT = 0.45
EMBEDDING_WEIGHT = 0.55
# Weights when the stored score files of earlier runs are merged.
STORED_VIEW_WEIGHT = 0.55
STORED_EMBEDDING_WEIGHT = 0.45

# Growth reports.
SERIES_START = _dt.date(2026, 10, 1)
REPORT_WEEK_END = _dt.date(2026, 11, 1)

# Lifecycle.
HOT_DAYS = 30
RETENTION_DAYS = 20
INDEX_DAYS = 365
CRAWL_WINDOW_DAYS = 365

# Crawl topic.
TOPIC_PARTITIONS = 9
RETRY_LIMIT = 2
EXPORT_RECORDS_PER_FILE = 50_000
