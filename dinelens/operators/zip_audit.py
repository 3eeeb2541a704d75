"""Audit which zip codes match between businesses and hospitals, and which look malformed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators.corpus import Corpus
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize

_STATUS_SQL = """case
    when documents > 0 then if(hospitals > 0, 'matched', 'no_hospital')
    else if(hospitals > 0, 'no_documents', 'neither')
end"""

# Matches a five-digit zip code, one with its leading zeros stripped, or a ZIP+4 code.
_REPAIRABLE_ZIP_PATTERN = r"\A(?:[0-9]{3,5}|[0-9]{5}-[0-9]{4})\z"


def audit_zips(corpus: Corpus, bed_usage: DataFrame) -> DataFrame:
    """Return every raw zip code with its ``businesses``, ``documents``, ``hospitals`` and ``status``.

    Only ``matched`` zip codes are used in correlation screens. ``likely_zip`` is set when trimming
    whitespace, dropping the ZIP+4 extension or restoring leading zeros yields another row's
    five-digit code. It does not affect any count.
    """
    counts = (
        corpus.listings.groupBy("zip_code").agg(
            F.expr("count(business_id) as businesses")
        ),
        corpus.document_counts(),
        bed_usage.select("zip_code", "hospitals"),
    )
    zips = materialize(
        reduce(lambda left, right: left.join(right, "zip_code", "full"), counts).fillna(
            0
        )
    )
    trimmed = F.trim("zip_code")
    normalized = F.when(trimmed.rlike(_REPAIRABLE_ZIP_PATTERN), F.lpad(trimmed, 5, "0"))
    classified = zips.withColumns(
        {
            "status": F.expr(_STATUS_SQL),
            "repaired": F.nullif(normalized, F.col("zip_code")),
        }
    )
    known_zips = zips.selectExpr("zip_code as repaired", "zip_code as likely_zip")
    return join_lookup(classified, known_zips, ["repaired"], "left").drop("repaired")
