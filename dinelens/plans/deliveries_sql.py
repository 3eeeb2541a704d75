"""DuckDB reference SQL for the ingestion and merge jobs."""

from dinelens.plans.common_sql import (
    DELIVERED_REPORTS,
    DELIVERED_REVIEWS,
    UPDATED_BUSINESSES,
    bed_usage,
    mention_ctes,
    query,
    rating_matrix,
)
from dinelens.plans.hospitals_sql import ZIP_BED_USAGE
from dinelens.plans.ratings_sql import LATEST_RATINGS

INGEST_REVIEW_LINES = query(
    DELIVERED_REVIEWS,
    """select line_id, d.line_id is not null as accepted, d.* exclude (line_id)
    from review_lines left join delivered_reviews d using (line_id)""",
)

INGEST_HOSPITAL_LINES = query(
    DELIVERED_REPORTS,
    """select line_id, d.line_id is not null as accepted, d.* exclude (line_id)
    from csv_records left join delivered_reports d using (line_id)""",
)

INGEST_MULTILINE_CSV = query(
    """numbered as materialized (
        select *, row_number() over (partition by file_name order by line_id) as i,
               i = count(*) over (partition by file_name) as is_last
        from hospital_lines),
    growing as (
        select file_name, 0::bigint as i, false as is_last, 0::bigint as line_id, 0::bigint as n_lines,
               '' as text, false as is_open
        from numbered where i = 1
        union all
        select *, regexp_full_match(text, '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),)*"([^"]|"")*')
        from (select n.file_name, n.i, n.is_last, if(is_open, g.line_id, n.line_id) as line_id,
                     if(is_open, n_lines + 1, 1) as n_lines, if(is_open, text || chr(10), '') || raw_line as text
              from growing g join numbered n on n.file_name = g.file_name and n.i = g.i + 1)),
    records as (
        select line_id, file_name, n_lines, ',' || text || if(is_open, chr(10), '') as written,
               [replace(regexp_extract(f, '^,"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(f, '^,("([^"]|"")*"?)?', '')
                for f in regexp_extract_all(written, ',("([^"]|"")*"?)?[^,]*')] as fields
        from growing where text != '' and (is_last or not is_open))""",
    """select line_id, file_name, n_lines, fields,
        regexp_full_match(written, '(,("([^"]|"")*"|[^",][^,]*|))+') and len(fields) = len(header) as well_formed
    from (select *, first(fields) over (partition by file_name order by line_id) as header from records)
    where fields != header""",
)

HOSPITAL_FIELDS_BY_HEADER = query(
    DELIVERED_REPORTS,
    """select line_id, header[i] as column_name, nullif(arg_max(fields[i], i), '') as value
    from csv_records, unnest(generate_series(1, least(len(fields), len(header)))) positions(i)
    where raw_line != '' and header_line != '' and fields is not null and header is not null
    group by all""",
)

MERGE_LATEST_RATINGS = query(
    DELIVERED_REVIEWS,
    rating_matrix("all_reviews"),
    f"""select n.*, case when o.user_id is null then 'inserted'
        when o.stars = n.stars and o.review_date = n.review_date then 'kept'
        else 'updated' end as action
    from latest n left join ({LATEST_RATINGS}) o using (user_id, business_id)""",
)

DELIVERED_RATING_CHANGES = query(
    DELIVERED_REVIEWS,
    rating_matrix("delivered_reviews"),
    f"""select n.*, o.stars as stored_stars, o.review_date as stored_date,
        case when o.user_id is null then 'new'
             when (n.review_date, n.stars) > (o.review_date, o.stars) then 'newer'
             when (n.review_date, n.stars) < (o.review_date, o.stars) then 'late' else 'repeated' end as status
    from latest n left join ({LATEST_RATINGS}) o using (user_id, business_id)""",
)

MERGE_BUSINESS_UPDATES = query(
    UPDATED_BUSINESSES,
    """select n.*, case when o.business_id is null then 'inserted'
        when o.postal_code is distinct from n.postal_code then 'updated' else 'kept' end as action
    from updated_businesses n left join stored_businesses o using (business_id)""",
)

MERGE_HOSPITAL_CORRECTIONS = query(
    DELIVERED_REPORTS,
    """corrections as (
        from delivered_reports where hospital_pk is not null and collection_week is not null
        qualify line_id = max(line_id) over (partition by hospital_pk, collection_week)),
    corrected as (
        from corrections union all by name
        from hospital_reports anti join corrections using (hospital_pk, collection_week))""",
    bed_usage("corrected"),
    f"""select zip_code, o.bed_usage as previous_usage, n.bed_usage
    from zip_usage n full join ({ZIP_BED_USAGE}) o using (zip_code)""",
)

REFRESH_ZIP_TERM_USAGE = query(
    DELIVERED_REVIEWS,
    """refreshed as (
        from reviews union all by name
        (from delivered_reviews anti join reviews using (review_id)
         qualify line_id = min(line_id) over (partition by review_id)))""",
    mention_ctes("refreshed"),
    """select scores.*, count(line_id) as new_hits
    from scores join mentions using (zip_code, term) group by all""",
)
