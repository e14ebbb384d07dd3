"""Registry of each profile's seven results, with their transformations and output schemas."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from trendlens.schemas import DOUBLE, INT, LONG, STRING, extend, make_schema
from trendlens.trends import lenient, strict


@dataclass(frozen=True)
class ResultSpec:
    """A result definition. Consumers validate output against the ``control`` column's total."""

    compute: Callable[[DataFrame], DataFrame]
    schema: StructType
    control: str
    from_cohorts: bool = True
    control_is_count: bool = False

    def has_whole_control(self) -> bool:
        """Return whether the control column holds integers, including counts stored as doubles."""
        return self.control_is_count or self.schema[self.control].dataType != DOUBLE


Profile = Mapping[str, ResultSpec]

_COHORT_SCHEMA = make_schema(language=STRING, year=INT)
COHORT_COUNTS_SCHEMA = extend(_COHORT_SCHEMA, repo_count=LONG, stars_sum=LONG)
TOPIC_COUNTS_SCHEMA = make_schema(topic=STRING, year=INT, count=LONG)
_TOP_REPOS_SCHEMA = make_schema(
    name=STRING, language=STRING, year=INT, stars=LONG, forks=LONG
)

LENIENT_PROFILE: Profile = {
    "lang_year_counts": ResultSpec(
        lenient.lang_year_counts, COHORT_COUNTS_SCHEMA, "stars_sum"
    ),
    "topic_counts": ResultSpec(
        lenient.topic_counts, TOPIC_COUNTS_SCHEMA, "count", from_cohorts=False
    ),
    "star_averages": ResultSpec(
        lenient.star_averages,
        extend(_COHORT_SCHEMA, total_stars=LONG, repo_count=LONG, avg_stars=DOUBLE),
        "repo_count",
    ),
    "top_languages": ResultSpec(
        lenient.top_languages,
        extend(_COHORT_SCHEMA, repo_count=LONG, total_stars=LONG, avg_stars=DOUBLE),
        "repo_count",
    ),
    "growth_rates": ResultSpec(
        lenient.growth_rates,
        extend(
            COHORT_COUNTS_SCHEMA,
            prev_year_count=DOUBLE,
            prev_year_stars=DOUBLE,
            growth_pct=DOUBLE,
            growth_stars_pct=DOUBLE,
        ),
        "prev_year_stars",
        control_is_count=True,
    ),
    "top_repos": ResultSpec(
        lenient.top_repos, _TOP_REPOS_SCHEMA, "stars", from_cohorts=False
    ),
    "market_share": ResultSpec(
        lenient.market_share,
        extend(
            _COHORT_SCHEMA,
            lang_count=LONG,
            star_sum=LONG,
            year_total=LONG,
            year_star_total=LONG,
            share_pct=DOUBLE,
            share_pct_stars=DOUBLE,
        ),
        "year_total",
    ),
}

STRICT_PROFILE: Profile = {
    "lang_year_counts": ResultSpec(
        strict.lang_year_counts, COHORT_COUNTS_SCHEMA, "repo_count"
    ),
    "topic_counts": ResultSpec(
        strict.topic_counts, TOPIC_COUNTS_SCHEMA, "count", from_cohorts=False
    ),
    "star_averages": ResultSpec(
        strict.star_averages, extend(_COHORT_SCHEMA, avg_stars=DOUBLE), "avg_stars"
    ),
    "top_languages": ResultSpec(
        strict.top_languages, extend(COHORT_COUNTS_SCHEMA, rank=INT), "rank"
    ),
    "growth_rates": ResultSpec(
        strict.growth_rates,
        make_schema(
            year=INT,
            language=STRING,
            repo_count=LONG,
            stars_sum=LONG,
            year_star_total=LONG,
            share_pct_stars=DOUBLE,
            prev_share_pct=DOUBLE,
            growth_stars_pct=DOUBLE,
        ),
        "stars_sum",
    ),
    "top_repos": ResultSpec(
        strict.top_repos, _TOP_REPOS_SCHEMA, "stars", from_cohorts=False
    ),
    "market_share": ResultSpec(
        strict.market_share,
        extend(_COHORT_SCHEMA, share_pct_stars=DOUBLE),
        "share_pct_stars",
    ),
}

PROFILES = {"lenient": LENIENT_PROFILE, "strict": STRICT_PROFILE}
