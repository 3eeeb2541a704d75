"""DuckDB SQL reference queries for some of the jobs, written independently of the operators."""

ARCHIVED_PAGES = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest
    from pages
), referred as (
    select *,
        case when payload_bytes >= 100 then nullif(min(page_id) over (partition by payload_digest), page_id) end
            as refers_to
    from payloads
)
select page_id, payload_bytes, payload_digest, if(refers_to is null, 'response', 'revisit') as record_type, refers_to
from referred
"""

URL_VERDICTS = """
with rules(rule_host, rule_path, verdict) as (
    values ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), places as (
    select row_number() over () as row, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, host, path, rule_host || rule_path as rule, coalesce(verdict, 'allow') as verdict
from places
left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
qualify row_number() over (partition by row order by length(rule_host || rule_path) desc) = 1
"""

LINE_QUALITY = r"""
with docs as (
    select row_number() over () as row, doc_id, coalesce(text, '') as text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), each_word as (
    select row, unnest(words) as word, generate_subscripts(words, 1) as i from docs
), windows as (
    select row, i, word || ' ' || lead(word, 1) over onward || ' ' || lead(word, 2) over onward as three
    from each_word window onward as (partition by row order by i)
), repeated as (
    select row, i from windows where three is not null qualify count(*) over (partition by row, three) > 1
), repeats as (
    select row, count(distinct i + step) as n_repeat_words from repeated, range(3) as steps(step) group by row
), lines as (
    select row, unnest(parts) as line, generate_subscripts(parts, 1) as i
    from (select row, string_split(text, chr(10)) as parts from docs)
), measured as (
    select *, length(line) as chars, regexp_matches(line, '[^\x20\x09-\x0D]') as worded,
        len(regexp_extract_all(line, '[#*$%&|<>]')) as symbols,
        list_sum([len(string_split(line, mark)) - 1 for mark in ['|', ' > ', ' » ', ' · ', ' • ']]) as separators
    from lines
), judged as (
    select *, case
        when not worded then null
        when chars <= 200 and regexp_matches(lower(line),
            'all rights reserved|cookie policy|enable javascript|licensed under|lorem ipsum|privacy policy|'
            || 'spdx-license-identifier|terms of service|terms of use|use cookies|uses cookies') then 'boilerplate'
        when chars <= 200 and regexp_full_match(lower(line),
            '[^\pL\pN]*(about us|back to top|click here|contact us|home|learn more|log in|next page|previous page|'
            || 'read more|share this|sign in|sign up|skip to content)[^\pL\pN]*') then 'navigation'
        when separators >= 2 and chars <= 30 * (separators + 1) then 'navigation'
        when 10 * symbols > chars then 'punctuation'
        when not regexp_matches(line, '[.!?…:;。！？؟।]["''”’»)\]]*[\x09-\x0D]* *$')
            and 2 * length(regexp_split_to_array(line, '[.!?] ')[-1]) > chars then 'punctuation'
    end as fault
    from measured
), cleaned as (
    select row, sum(symbols)::bigint as n_symbols,
        count(*) filter (worded) - count(distinct line) filter (worded) as n_dup_lines,
        count(*) filter (fault = 'boilerplate') as boilerplate_lines,
        count(*) filter (fault = 'navigation') as navigation_lines,
        count(*) filter (fault = 'punctuation') as punctuation_lines,
        coalesce(sum(chars) filter (fault is not null), 0) as lost, sum(chars) as total,
        coalesce(string_agg(line, chr(10) order by i) filter (fault is null), '') as clean_text
    from judged group by row
)
select doc_id, len(words) as n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    n_symbols, n_dup_lines, coalesce(n_repeat_words, 0) as n_repeat_words,
    len(words) < 50 or 2 * coalesce(n_repeat_words, 0) > len(words) as base_failed,
    not base_failed and 100 * lost <= 30 * total as kept,
    boilerplate_lines, navigation_lines, punctuation_lines,
    lost / greatest(total, 1) as lost_share, sha256(clean_text) as clean_sha256
from docs join cleaned using (row) left join repeats using (row)
"""

_SOUND_VECTOR = "len([x for x in embedding if isfinite(x)]) = len(embedding)"

EMBEDDING_NEIGHBORS = f"""
with vectors as (
    select vec_id, embedding::double[] as vector from embeddings
    where {_SOUND_VECTOR} and len([x for x in embedding if x != 0]) > 0
), pairs as (
    select q.vec_id as query_id, c.vec_id,
        list_reduce([p[1] * p[2] for p in list_zip(q.vector, c.vector)], lambda total, x: total + x) + 0 as score
    from vectors q join vectors c on q.vec_id != c.vec_id and len(q.vector) = len(c.vector)
    where q.vec_id % 20 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from pairs qualify rank <= 20
"""


def hard_negatives(embeddings: str) -> str:
    """Build the query that mines training triples from the given embeddings table."""
    return f"""
with vectors as (
    select vec_id, label, [floor(256 * x::double)::bigint for x in embedding] as vector from {embeddings}
    where label is not null and {_SOUND_VECTOR}
), scores as materialized (
    select a.vec_id as anchor_id, c.vec_id, a.label = c.label as is_alike,
        coalesce(list_sum([p[1] * p[2] for p in list_zip(a.vector, c.vector)]), 0)::bigint as score
    from vectors a join vectors c on a.vec_id != c.vec_id and len(a.vector) = len(c.vector)
    where a.vec_id % 50 = 0
), positives as (
    select anchor_id, vec_id as positive_id, score as positive_score from scores where is_alike
    qualify row_number() over (partition by anchor_id order by score desc, vec_id) <= 5
)
select anchor_id, positive_id,
    (row_number() over (partition by anchor_id, positive_id order by score desc, vec_id))::int as rank,
    vec_id as negative_id, positive_score, score as negative_score
from positives join scores using (anchor_id)
where not is_alike and 100 * score between 50 * positive_score and 95 * positive_score
qualify rank <= 3
"""


HARD_NEGATIVES = hard_negatives("embeddings")

INFILLED_DOCUMENTS = r"""
with docs as (
    select doc_id, coalesce(text, '') as body, regexp_extract_all(body, '[^\n]*\n|[^\n]+') as lines, len(lines) as n,
        [('0x' || substr(sha256('7:' || doc_id), 1 + 8 * i, 8))::bigint for i in range(4)] as h
    from documents
), parts as (
    select *, least(h[1] % (n + 1), h[2] % (n + 1)) as low, greatest(h[1] % (n + 1), h[2] % (n + 1)) as high,
        coalesce(array_to_string(lines[1:low], ''), '') as prefix,
        coalesce(array_to_string(lines[low + 1:high], ''), '') as middle,
        coalesce(array_to_string(lines[high + 1:], ''), '') as suffix,
        case when body = '' or regexp_matches(body, '<[PSM]>') then 'plain'
             when h[4] % 100 < 50 then 'spm' else 'psm' end as form
    from docs
)
select doc_id, n, form,
    if(form = 'plain', null, length(prefix)) as prefix_chars, if(form = 'plain', null, length(middle)) as middle_chars,
    sha256(case form when 'psm' then '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                     when 'spm' then '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                     else body end) as output_sha256,
    sha256(body) as restored_sha256
from parts
"""
