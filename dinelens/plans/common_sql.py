"""DuckDB SQL for the steps that many jobs share, with the default settings.

Each fragment is a list of common table expressions (CTEs). The SQL is deliberately naive, using
cross joins and dense tables, so that it is an independent reference for the Spark jobs.
"""

WORD_CHAR = r"[\p{L}\p{N}_]"
MISSING_VALUES = "('', '''''', '-99', '-999', '-9999', '-99999', '-999999')"
IS_COMPLETE = """user_id is not null and business_id is not null and review_date is not null
    and isfinite(stars)"""


def query(*parts: str) -> str:
    """Build a SQL statement from CTE fragments followed by a final ``select``."""
    *ctes, select = parts
    return f"with recursive {', '.join(ctes)}\n{select}" if ctes else select


def rating_matrix(reviews: str = "reviews") -> str:
    """Return the ``latest``, ``well_rated``, ``dated_matrix`` and ``matrix`` CTEs."""
    return f"""
    latest as (
        select user_id, business_id, stars, review_date from {reviews} where {IS_COMPLETE}
        qualify row_number() over (
            partition by user_id, business_id order by review_date desc, stars desc) = 1),
    well_rated as (select * from latest qualify count(*) over (partition by business_id) >= 30),
    dated_matrix as (select * from well_rated qualify count(*) over (partition by user_id) >= 5),
    matrix as materialized (select user_id, business_id, stars from dated_matrix)"""


def collaborative_filtering_ctes(
    axis: str, matrix: str = "matrix", where: str = "true", k: int = 50
) -> str:
    """Return the ``<axis>_*`` CTEs for cosine similarities, nearest neighbors, predictions and top-10 lists."""
    id_col, feature_col = (
        ("user_id", "business_id") if axis == "user" else ("business_id", "user_id")
    )
    return f"""
    {axis}_entries as (
        select *, sqrt(sum(c * c) over (partition by id)) as norm
        from (select {id_col} as id, {feature_col} as feature,
                     stars * count(*) over w - sum(stars) over w as c
              from {matrix} window w as (partition by {id_col}))),
    {axis}_cosines as (
        select a.id, b.id as other_id, count(*) as overlap,
               round(sum(a.c * b.c) / nullif(sqrt(round(a.norm ^ 2) * round(b.norm ^ 2)), 0), 12)
                   + 0 as similarity
        from {axis}_entries a join {axis}_entries b on a.feature = b.feature and a.id != b.id
        where {where} group by a.id, b.id, a.norm, b.norm
        having count(*) >= {2 if axis == "user" else 1}),
    {axis}_neighbors as (
        select *, row_number() over (partition by id order by similarity desc, other_id) as rank
        from {axis}_cosines where similarity > 0 qualify rank <= {k}),
    {axis}_votes as (
        select n.id as {id_col}, m.{feature_col}, n.other_id as neighbor_id, m.stars, n.similarity, n.rank
        from {axis}_neighbors n join {matrix} m on m.{id_col} = n.other_id),
    {axis}_tallies as (
        select user_id, business_id, sum(similarity * stars) / sum(similarity) as prediction,
               count(*) as support
        from {axis}_votes group by all),
    {axis}_predictions as (
        select * from {axis}_tallies anti join {matrix} using (user_id, business_id)
        where support >= 3),
    {axis}_lists as (
        select *, row_number() over (
            partition by user_id order by round(prediction, 9) desc, support desc, business_id
        ) as rank
        from {axis}_predictions qualify rank <= 10)"""


IS_TARGET = "user_id in (select user_id from target_users)"
MATRIX = rating_matrix()
TARGET_USER_CF = collaborative_filtering_ctes(
    "user", where="a.id in (select user_id from target_users)"
)
TARGET_ITEM_CF = collaborative_filtering_ctes(
    "business", where=f"b.id in (select business_id from matrix where {IS_TARGET})"
)

HOLDOUT_SPLIT = """
    held_out as (
        select user_id, business_id, stars from dated_matrix
        qualify row_number() over (partition by user_id order by review_date desc, business_id) = 1),
    training as materialized (select * from matrix anti join held_out using (user_id, business_id))"""


def parse_measure_sql(column: str) -> str:
    """Return SQL that parses a hospital report column as a finite double, or null if missing or invalid."""
    number = f"try_cast({column} as double)"
    return rf"""case
        when regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         and isfinite({number}) and {number} not in (-99, -999, -9999, -99999, -999999)
        then {number} end"""


def bed_usage(reports: str = "hospital_reports") -> str:
    """Return the ``filled``, ``measured``, ``usable``, ``hospitals``, ``zip_usage`` and ``weekly_usage`` CTEs."""
    return f"""
    filled as (
        select hospital_pk, collection_week, zip_code, total_beds, inpatient from {reports}
        where hospital_pk != '' and zip_code not in {MISSING_VALUES}
          and total_beds not in {MISSING_VALUES} and inpatient not in {MISSING_VALUES}),
    measured as (
        select * from (
            select hospital_pk, collection_week, zip_code,
                   {parse_measure_sql("total_beds")} as total_beds, {parse_measure_sql("inpatient")} as inpatient
            from filled)
        where total_beds is not null and inpatient is not null),
    usable as (select *, inpatient / total_beds as ratio from measured where total_beds >= 30),
    hospitals as (
        select hospital_pk,
               first(zip_code order by nullif(collection_week, '') nulls last, zip_code) as zip_code,
               count(*) as reports, count(distinct zip_code) as zips_seen, avg(ratio) as bed_usage
        from usable group by hospital_pk),
    zip_usage as (
        select zip_code, count(*) as hospitals, avg(bed_usage) as bed_usage
        from hospitals group by zip_code),
    weekly_usage as (
        select zip_code, collection_week, count(*) as hospitals, avg(ratio) as bed_usage
        from (select hospital_pk, collection_week, avg(ratio) as ratio
              from usable where collection_week != '' group by all)
        join hospitals using (hospital_pk) group by all)"""


BED_USAGE = bed_usage()


def documents(reviews: str = "reviews", businesses: str = "businesses") -> str:
    """Return the ``docs`` and ``zip_docs`` CTEs."""
    return f"""
    docs as (
        select r.*, b.postal_code as zip_code
        from {reviews} r join {businesses} b using (business_id)
        where length(r.text) >= 256 and b.postal_code is not null),
    zip_docs as (
        select zip_code, count(*) as documents, avg(length(text)) as mean_length
        from docs group by zip_code)"""


def mention_ctes(
    reviews: str = "reviews", businesses: str = "businesses", mixed_case: bool = False
) -> str:
    """Return the document CTEs plus ``terms``, ``occurrences``, ``mentions``, ``scores`` and ``dense_scores``."""
    is_case_sensitive = "not is_prefix" if mixed_case else "false"
    return f"""
    terms as (
        select term, lower(regexp_replace(term, '[*]$', '')) as stem,
               ends_with(term, '*') as is_prefix, min(line_id) as first_line_id
        from lexicon where term not in ('', '*') group by term),
    searches as (
        select text, term, is_prefix, if({is_case_sensitive}, text, lowered) as body,
               if({is_case_sensitive}, term, stem) as needle
        from (select distinct text, lower(text) as lowered from {reviews}), terms),
    places as (
        select *, strpos(body, needle) as place from searches where contains(body, needle)
        union all
        select * replace (place + strpos(substr(body, place + 1), needle) as place)
        from places where contains(substr(body, place + 1), needle)),
    occurrences as materialized (
        select text, term, is_prefix, needle || rest as word
        from (select *, regexp_extract(substr(body, place + length(needle)), '^{WORD_CHAR}*') as rest
              from places)
        where (is_prefix or rest = '')
          and (place = 1 or not regexp_matches(substr(body, place - 1, 1), '{WORD_CHAR}'))),
    {documents(reviews, businesses)},
    text_terms as (select distinct text, term from occurrences),
    mentions as (select * from docs join text_terms using (text)),
    scores as (
        select zip_code, term, count(*) as hits, documents, count(*) / documents as score
        from mentions join zip_docs using (zip_code) group by zip_code, term, documents),
    dense_scores as (
        select zip_code, term, coalesce(score, 0) as score
        from (select zip_code, term from zip_docs, terms) left join scores using (zip_code, term))"""


MENTIONS = mention_ctes()

MONTHLY_SCORES = r"""
    month_docs as (
        select zip_code, left(review_date, 7) as review_month, count(*) as documents from docs
        where regexp_matches(review_date, '^\d{4}-(0[1-9]|1[0-2])') group by all),
    monthly_scores as (
        select zip_code, review_month, term, count(*) as hits, documents,
               count(*) / documents as score
        from (select *, left(review_date, 7) as review_month from mentions)
        join month_docs using (zip_code, review_month)
        group by zip_code, review_month, term, documents)"""

SAMPLES = """
    samples as materialized (
        select term, zip_code, score, bed_usage from dense_scores join zip_usage using (zip_code))"""


def has_variance_sql(column: str) -> str:
    """Return a SQL predicate that checks whether a column varies by more than floating-point error."""
    return f"max({column}) - min({column}) > 1e-14 * max(abs({column}))"


def pearson_sql(x: str, y: str, decimals: int = 12) -> str:
    """Return a SQL aggregate for Pearson's r, which is null if either column is constant."""
    return f"case when {has_variance_sql(x)} and {has_variance_sql(y)} then round(corr({x}, {y}), {decimals}) + 0 end"


def significance_test_ctes(
    source: str, count: str = "(select count(*) from terms)", freedom: str = "n - 2"
) -> str:
    """Return CTEs ending in ``tests``, which adds ``t``, ``p`` and ``p_adjusted`` to a table with ``r``.

    The incomplete beta function is evaluated as a power series, using whichever tail converges well.
    """
    return f"""
    p_values as (
        select * exclude (h, s),
               case when h > 0 and s < 1 then r * sqrt(2 * h / (1 - s)) end as t,
               case when r is null or h <= 0 then null when s >= 1 then 0 when s = 0 then 1
                    when s < 0.5 and s * h < 3 then 1 - list_sum([
                        exp(lgamma(h + 0.5 + j) - lgamma(h) - lgamma(1.5 + j)
                            + h * ln(1 - s) + (0.5 + j) * ln(s)) for j in range(200)])
                    else sqrt(s) * list_sum([
                        exp(lgamma(h + 0.5 + j) - lgamma(h + 1 + j) - lgamma(0.5)
                            + (h + j) * ln(1 - s)) for j in range(ceil(40 / s)::bigint)])
               end as p
        from (select *, ({freedom}) / 2 as h, r * r as s from {source})),
    tests as (
        select *, case when p is not null then least(1, p * {count}) end as p_adjusted
        from (select * replace (if(p < 1e-300, 0, p) as p) from p_values))"""


SCREEN = f"""{SAMPLES},
    correlations as (
        select term, count(zip_code) as n, {pearson_sql("score", "bed_usage")} as r
        from terms left join samples using (term) group by term),
    {significance_test_ctes("correlations")},
    strongest as (
        select if(r > 0, 'positive', 'negative') as direction,
               row_number() over (partition by r > 0 order by abs(r) desc, term) as rank,
               term, r, p, p_adjusted
        from tests where r != 0 qualify rank <= 20)"""

TOP_TERMS = """
    top_terms as (
        select zip_code, row_number() over (
                   partition by zip_code order by score desc, is_prefix desc, first_line_id
               ) as rank, term, score
        from scores join terms using (term) qualify rank <= 5)"""


def _parse_json_objects_sql(lines: str) -> str:
    return f"""(
        select line_id, map(list(key), list(value)) as fields
        from (select line_id, e.key, arg_max(e.value, e.id) as value
              from {lines}, json_each(if(json_valid(raw_line), raw_line, '1')) e
              where e.key is not null group by all)
        group by line_id)"""


def _extract_json_string_sql(key: str) -> str:
    return f"if(json_type(fields['{key}']) = 'VARCHAR', fields['{key}'] ->> '$', null)"


DELIVERED_REVIEWS = f"""
    delivered_reviews as materialized (
        select * from (
            select line_id, {_extract_json_string_sql("review_id")} as review_id,
                   {_extract_json_string_sql("user_id")} as user_id,
                   {_extract_json_string_sql("business_id")} as business_id,
                   if(json_type(fields['stars']) in ('DOUBLE', 'BIGINT', 'UBIGINT'),
                      try_cast(fields['stars'] as double), null) as stars,
                   {_extract_json_string_sql("date")} as review_date, {_extract_json_string_sql("text")} as text
            from {_parse_json_objects_sql("review_lines")})
        where review_id is not null and {IS_COMPLETE}),
    all_reviews as (
        select * from reviews union all by name select * exclude (line_id) from delivered_reviews)"""

UPDATED_BUSINESSES = f"""
    stored_businesses as (
        select business_id, min(postal_code) as postal_code from businesses group by business_id),
    delivered_businesses as (
        select business_id, arg_max(postal_code, line_id) as postal_code
        from (select line_id, {_extract_json_string_sql("business_id")} as business_id,
                     {_extract_json_string_sql("postal_code")} as postal_code
              from {_parse_json_objects_sql("business_lines")})
        where business_id is not null and postal_code is not null group by business_id),
    updated_businesses as (
        select * from delivered_businesses union all
        select * from stored_businesses anti join delivered_businesses using (business_id))"""

DELIVERED_REPORTS = """
    csv_lines as (
        select *, case when regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",][^,]*|),)+')
                  then [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) for f in
                        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
                  end as fields
        from hospital_lines),
    csv_records as (
        select *, first(fields) over file as header, first(raw_line) over file as header_line
        from csv_lines window file as (partition by file_name order by line_id)
        qualify row_number() over file > 1 and (fields = header) is not true),
    delivered_reports as (
        select line_id, nullif(fields[1], '') as hospital_pk,
               nullif(fields[2], '') as collection_week, nullif(fields[8], '') as zip_code,
               nullif(fields[12], '') as total_beds, nullif(fields[15], '') as inpatient
        from csv_records where len(fields) >= 15)"""
