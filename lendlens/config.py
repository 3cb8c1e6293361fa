"""Constants of the late-return study, gathered in one frozen configuration."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

# Postal codes of the home (Portland) area, as listed by the study.
HOME_POSTAL_CODES: tuple[int, ...] = (
    97229, 97206, 97080, 97219, 97230, 97202, 97030, 97236,
    97233, 97203, 97266, 97217, 97211, 97213, 97220, 97214,
    97212, 97060, 97215, 97239, 97209, 97216, 97201, 97232,
    97218, 97210, 97272, 97221, 97259, 97255, 97205, 97024,
    97227, 97271, 97231, 97019, 97014, 97049, 97204, 97208,
    97258, 97299, 97010, 97282, 97207, 97228, 97238, 97242,
    97240, 97253, 97251, 97254, 97256, 97280, 97286, 97283,
    97291, 97290, 97293, 97292, 97296, 97294, 97250, 97252,
)

# Words kept lower case inside a title-cased city name, unless first.
TITLE_SMALL_WORDS: tuple[str, ...] = (
    "a", "an", "and", "at", "by", "for", "from", "in", "into",
    "of", "on", "or", "the", "to", "with",
)

# Book-length buckets: (label, exclusive lower bound, inclusive upper bound).
# Pages of 200 or fewer get no bucket; the last bucket is open above.
PAGE_BUCKETS: tuple[tuple[str, float, float | None], ...] = (
    ("200-400", 200.0, 400.0),
    ("401-600", 400.0, 600.0),
    ("601-800", 600.0, 800.0),
    ("801-1000", 800.0, 1000.0),
    (">1000", 1000.0, None),
)

LONGEST_BUCKET = ">1000"

# Group labels the study leaves out of some reports ("unknown" and "other").
EXCLUDED_LEVELS: tuple[str, ...] = ("NA", "others")


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of the study; the defaults reproduce the original analysis.

    ``as_of`` is the date that returns and checkouts may not lie after.  It
    defaults to the day the run starts and is fixed once per run, so that
    every output of one run sees the same date.
    """

    late_after_days: int = 28
    study_year: int = 2018
    top_k: int = 20
    min_group_size: int = 10
    min_category_rate: float = 0.1
    price_band_width: float = 10.0
    min_repeat_loans: int = 5
    repeat_late_share: float = 0.5
    split_seed: str = "123"
    test_fraction: float = 0.8
    home_postal_codes: tuple[int, ...] = HOME_POSTAL_CODES
    title_small_words: tuple[str, ...] = TITLE_SMALL_WORDS
    page_buckets: tuple[tuple[str, float, float | None], ...] = PAGE_BUCKETS
    as_of: _dt.date = field(default_factory=_dt.date.today)

    def with_(self, **changes) -> "StudyConfig":
        return replace(self, **changes)


DEFAULT = StudyConfig
