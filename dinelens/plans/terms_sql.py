"""DuckDB SQL equivalents of the term usage jobs."""

from dinelens.plans.common_sql import (
    MENTIONS,
    MONTHLY_SCORES,
    TOP_TERMS,
    documents,
    mention_ctes,
    query,
)

ZIP_TERM_USAGE = query(MENTIONS, "from scores")
ZIP_TOP_TERMS = query(MENTIONS, TOP_TERMS, "from top_terms")
ZIP_TOP_TERMS_MIXED_CASE = query(
    mention_ctes(mixed_case=True), TOP_TERMS, "from top_terms"
)

DISTINCTIVE_ZIP_TERMS = query(
    MENTIONS,
    """compared as (
        select zip_code, term, score, (h - hits) / (n - documents) as score_elsewhere,
               (score - score_elsewhere)
                   / sqrt(h / n * (1 - h / n) * (1 / documents + 1 / (n - documents))) as z
        from (select *, sum(hits) over (partition by term) as h, (select count(*) from docs) as n
              from scores)
        where n > documents and n > h)""",
    """select *, row_number() over (partition by zip_code order by round(z, 9) desc, term) as rank
    from compared where z > 0 qualify rank <= 5""",
)

MONTHLY_TERM_USAGE = query(MENTIONS, MONTHLY_SCORES, "from monthly_scores")

LEXICON_COVERAGE = query(
    MENTIONS,
    """select terms.*, count(zip_code) as hits, count(distinct zip_code) as zips
    from terms left join mentions using (term) group by all""",
)

REVIEW_TERM_MATCHES = query(
    MENTIONS, "select distinct review_id, zip_code, term from mentions"
)

TERM_OCCURRENCE_COUNT = query(
    MENTIONS,
    """select review_id, count(term) as occurrences, count(distinct term) as distinct_terms
    from (select distinct review_id, text from reviews) left join occurrences using (text)
    group by review_id""",
)

TERM_COOCCURRENCE = query(
    MENTIONS,
    """singles as (select term, count(*) as hits from mentions group by term),
    pairs as (
        select a.term as term_a, b.term as term_b, count(*) as together
        from mentions a join text_terms b on a.text = b.text and a.term < b.term group by all)""",
    """select pairs.*, together * (select count(*) from docs) / (a.hits * b.hits) as lift
    from pairs join singles a on a.term = term_a join singles b on b.term = term_b""",
)

PREFIX_EXPANSIONS = query(
    MENTIONS,
    """select term, word, count(*) as hits
    from docs join (select distinct text, term, word from occurrences where is_prefix) using (text)
    group by all""",
)

LONG_REVIEWS = (
    "select review_id, business_id, text from reviews where length(text) >= 256"
)

LOCATED_REVIEWS = """
    select business_id, review_id, zip_code, copies
    from reviews join (select business_id, postal_code as zip_code, count(*) as copies
                       from businesses where postal_code is not null group by all)
    using (business_id)"""

ZIP_DOCUMENT_COUNTS = query(documents(), "select zip_code, documents from zip_docs")
ZIP_TERM_HITS = query(MENTIONS, "select zip_code, term, hits from scores")
DENSE_TERM_SCORES = query(MENTIONS, "from dense_scores")
