"""DuckDB SQL equivalents of the correlation screening jobs."""

from dinelens.plans.common_sql import (
    BED_USAGE,
    MENTIONS,
    MONTHLY_SCORES,
    SAMPLES,
    SCREEN,
    TOP_TERMS,
    WORD_CHAR,
    pearson_sql,
    documents,
    query,
    significance_test_ctes,
    has_variance_sql,
)

_SAMPLES = (BED_USAGE, MENTIONS, SAMPLES)
_SCREEN = (BED_USAGE, MENTIONS, SCREEN)
_TEST_COUNT = "(select count(*) from correlations)"
_TESTS_WITHOUT_T = "select * exclude (t) from tests"

CORRELATION_SCREEN = query(*_SCREEN, "from tests")
TOP_CORRELATED_TERMS = query(*_SCREEN, "from strongest")
TOP_POSITIVE_TERMS = query(
    *_SCREEN, "select * exclude (direction) from strongest where r > 0"
)
TOP_NEGATIVE_TERMS = query(
    *_SCREEN, "select * exclude (direction) from strongest where r < 0"
)

STANDARDIZED_SAMPLES = query(
    *_SAMPLES,
    f"""moments as (
        select term, avg(score) as mean_x, if({has_variance_sql("score")}, stddev_pop(score), null) as sd_x,
               avg(bed_usage) as mean_y,
               if({has_variance_sql("bed_usage")}, stddev_pop(bed_usage), null) as sd_y
        from samples group by term)""",
    """select samples.*, round((score - mean_x) / sd_x, 9) as score_z,
        round((bed_usage - mean_y) / sd_y, 9) as usage_z
    from samples join moments using (term)""",
)

FALSE_DISCOVERY_SCREEN = query(
    *_SCREEN,
    """placed as (
        select term, p, row_number() over (order by p) as i, (select count(*) from terms) as m
        from tests where p is not null),
    corrected as (
        select a.term, least(1, max((b.m - b.i + 1) * b.p) filter (b.i <= a.i)) as p_holm,
               least(1, min(b.m * b.p / b.i) filter (b.i >= a.i)) as q
        from placed a, placed b group by a.term)""",
    "select term, p, p_holm, q from tests left join corrected using (term)",
)


def _average_rank_sql(value: str) -> str:
    rounded = f"round({value}, 12)"
    return f"""rank() over (partition by term order by {rounded})
        + (count(*) over (partition by term, {rounded}) - 1) / 2"""


RANK_CORRELATION_SCREEN = query(
    *_SAMPLES,
    f"""ranks as (
        select term, {_average_rank_sql("score")} as x, {_average_rank_sql("bed_usage")} as y from samples),
    correlations as (
        select term, count(x) as n, {pearson_sql("x", "y")} as r
        from terms left join ranks using (term) group by term)""",
    significance_test_ctes("correlations"),
    _TESTS_WITHOUT_T,
)

PARTIAL_CORRELATION_SCREEN = query(
    *_SAMPLES,
    f"""legs as (
        select term, count(zip_code) as n, {pearson_sql("score", "bed_usage", 17)} as a,
               {pearson_sql("score", "mean_length", 17)} as b,
               {pearson_sql("bed_usage", "mean_length", 17)} as c
        from terms left join (samples join zip_docs using (zip_code)) using (term) group by term),
    correlations as (
        select term, n, case when n >= 4 and round(abs(b), 12) < 1 and round(abs(c), 12) < 1
            then round((a - b * c) / sqrt((1 - b * b) * (1 - c * c)), 12) end as r
        from legs)""",
    significance_test_ctes("correlations", freedom="n - 3"),
    _TESTS_WITHOUT_T,
)

STATE_CORRELATION_SCREEN = query(
    *_SAMPLES,
    f"""states as (
        select postal_code as zip_code, min(state_code) as state_code
        from businesses where state_code != '' group by postal_code),
    correlations as (
        select state_code, term, count(*) as n, {pearson_sql("score", "bed_usage")} as r
        from samples join states using (zip_code) group by all having n >= 3)""",
    significance_test_ctes("correlations", _TEST_COUNT),
    _TESTS_WITHOUT_T,
)

OPEN_VOCABULARY_SCREEN = query(
    BED_USAGE,
    documents(),
    f"""zips as (select * from zip_docs join zip_usage using (zip_code)),
    held as (
        select zip_code, word, count(*) as hits
        from (select zip_code,
                     unnest(list_distinct(regexp_extract_all(lower(text), '{WORD_CHAR}+'))) as word
              from docs semi join zips using (zip_code))
        group by all),
    vocabulary as (select word, count(*) as zips from held group by word having count(*) >= 3),
    correlations as (
        select word, count(*) as n, zips,
               {pearson_sql("coalesce(hits, 0) / documents", "bed_usage")} as r
        from (from vocabulary, zips) left join held using (zip_code, word) group by word, zips)""",
    significance_test_ctes("correlations", _TEST_COUNT),
    _TESTS_WITHOUT_T,
)

LAGGED_CORRELATION_SCREEN = query(
    BED_USAGE,
    MENTIONS,
    MONTHLY_SCORES,
    """grid as (select term, range as lag_months from terms, range(4)),
    monthly_usage as (
        select zip_code, left(collection_week, 7) as usage_month, avg(bed_usage) as bed_usage
        from weekly_usage group by all),
    pairs as (
        select term, lag_months, coalesce(score, 0) as score, bed_usage
        from (select *, strftime(try_cast(review_month || '-01' as date) + to_months(lag_months::int),
                                 '%Y-%m') as usage_month
              from month_docs, grid)
        join monthly_usage using (zip_code, usage_month)
        left join monthly_scores using (zip_code, review_month, term))""",
    f"""select term, lag_months, count(score) as n, {pearson_sql("score", "bed_usage")} as r
    from grid left join pairs using (term, lag_months) group by all""",
)

INFLUENTIAL_ZIPS = query(
    *_SCREEN,
    f"""removals as (
        select term, a.zip_code, {pearson_sql("b.score", "b.bed_usage")} as r_without
        from samples a join samples b using (term) where a.zip_code != b.zip_code group by all)""",
    """select term, r, min(r_without) over w as r_min, max(r_without) over w as r_max,
        zip_code, r_without
    from removals join correlations using (term) where r_without is not null
    window w as (partition by term)
    qualify row_number() over (w order by round(abs(r_without - r), 9) desc, zip_code) = 1""",
)

TERM_STARS_SCREEN = query(
    MENTIONS,
    f"""cells as (
        select term, stars, (t.text is not null)::int as x
        from (select text, stars, term from docs, terms where isfinite(stars))
        left join text_terms t using (text, term)),
    correlations as (
        select term, count(x) as n, count(*) filter (x = 1) as hits,
               avg(stars) filter (x = 1) as mean_stars, {pearson_sql("x", "stars")} as r
        from terms left join cells using (term) group by term)""",
    significance_test_ctes("correlations"),
    _TESTS_WITHOUT_T,
)

TERM_CORRELATION_MATRIX = query(
    MENTIONS,
    f"""pairs as (
        select a.term as term_a, b.term as term_b, {pearson_sql("a.score", "b.score")} as r
        from dense_scores a join dense_scores b using (zip_code) group by all)""",
    """select term_a, term_b, (select count(*) from zip_docs) as n, r
    from (select a.term as term_a, b.term as term_b from terms a, terms b where a.term < b.term)
    left join pairs using (term_a, term_b)""",
)

ZIP_MATCH_AUDIT = query(
    BED_USAGE,
    documents(),
    r"""zips as (
        select zip_code, coalesce(businesses, 0) as businesses, coalesce(documents, 0) as documents,
               coalesce(zip_usage.hospitals, 0) as hospitals, trim(zip_code, ' ') as bare,
               case when regexp_full_match(bare, '\d{3,4}') then right('00' || bare, 5)
                    when regexp_full_match(bare, '\d{5}(-\d{4})?') then left(bare, 5) end as repaired
        from (select postal_code as zip_code, count(distinct business_id) as businesses
              from businesses where postal_code is not null group by all)
        left join zip_docs using (zip_code) full join zip_usage using (zip_code))""",
    """select zip_code, businesses, documents, hospitals,
        ['neither', 'no_hospital', 'no_documents', 'matched'][1 + sign(documents) + 2 * sign(hospitals)] as status,
        case when repaired != zip_code and repaired in (select zip_code from zips) then repaired end as likely_zip
    from zips""",
)

TARGET_ZIP_SAMPLES = query(
    *_SAMPLES,
    TOP_TERMS,
    """select samples.*, rank as top_rank from samples left join top_terms using (zip_code, term)
    where zip_code in (select zip_code from target_zips)""",
)

PAIRED_SAMPLES = query(*_SAMPLES, "from samples")
TERM_CORRELATIONS = query(*_SCREEN, "from correlations")
TERM_P_VALUES = query(*_SCREEN, "select * exclude (p_adjusted) from tests")
CORRECTED_P_VALUES = query(*_SCREEN, "select term, p, p_adjusted from tests")
