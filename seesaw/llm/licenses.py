"""Finding licences by the digest of a canonical form, in the spirit of the SPDX matching guidelines."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from seesaw.llm.frames import select_as
from seesaw.llm.known_licenses import (
    KNOWN_DIGESTS,
    LICENSE_CATEGORIES,
    LicenseDigest,
    LicenseText,
    get_known_license_texts,
)
from seesaw.workspace import create_small_table

# Spellings that mean the same, in lower case and without spaces or hyphens, and the form that stands for both.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}
_LINE_PREFIX_PATTERN = r"^[ \t#*/;%>-]*+"
_COPYRIGHT_LINE_PATTERN = (
    rf"{_LINE_PREFIX_PATTERN}(?:copyright\h*+(?:\(c\)|[©\d\[<{{])|©|\(c\)\h*+\d).*+"
)
# The reservation of rights that follows a copyright line belongs to it, and says nothing about the licence.
_COPYRIGHT_BLOCK_PATTERN = rf"(?mi){_COPYRIGHT_LINE_PATTERN}(?:\R{{1,2}}{_LINE_PREFIX_PATTERN}all rights reserved\W*?$)?"
_LIST_NUMBER_PATTERN = rf"{_LINE_PREFIX_PATTERN}(?:\d[.)]|\([a-z\d]\))\h"
# What varies between copies, in canonical text, and a phrase that every text with it has: the holder's name in the
# clauses of the BSD and ISC kind, and the changing postal address in the GNU texts.
_VARIABLE_TEXT_PATTERNS = {
    "neitherthename": "(?<=neitherthename).{0,200}?(?=maybeused)",
    "softwareisprovidedby": "(?<=softwareisprovidedby).{0,150}?(?=asisand)",
    "providedasisand": "(?<=providedasisand).{0,150}?(?=disclaim)",
    "innoeventshall": "(?<=innoeventshall).{0,150}?(?=beliable)",
    "freesoftwarefoundation": "(?:51franklin|59temple|675mass).{0,60}?usa",
}


def normalize_license_text(text: Column) -> Column:
    """Only the letters and digits of a text, in lower case and one spelling.

    Copyright lines and list numbers are dropped, and so are the names and addresses that vary between copies.
    """
    return _normalize_body(regexp_replace(text, _COPYRIGHT_BLOCK_PATTERN, ""))


def _normalize_body(text: Column) -> Column:
    bare = regexp_replace(lower(text), f"(?m){_LIST_NUMBER_PATTERN}", "")
    canonical = regexp_replace(
        replace(bare, lit("&"), lit("and")), r"[^\p{L}\p{N}]+", ""
    )
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        canonical = replace(canonical, lit(variant), lit(standard))
    # As the argument of a function, the canonical text is computed once however often it is looked at.
    return transform(array(canonical), _strip_variable_text)[0]


def _strip_variable_text(canonical: Column) -> Column:
    """Looking for the phrases is far cheaper than running the patterns, which hardly any text needs."""
    needed = reduce(operator.or_, map(canonical.contains, _VARIABLE_TEXT_PATTERNS))
    return when(
        needed,
        regexp_replace(canonical, "|".join(_VARIABLE_TEXT_PATTERNS.values()), ""),
    ).otherwise(canonical)


def scan_licenses(
    docs: DataFrame,
    catalogue: Iterable[LicenseText | LicenseDigest] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per id: the sorted ``licenses`` found, the strictest of their ``terms``, and ``whole_text``.

    The SHA-256 digest of each entire canonical text is joined to those of the catalogue, by default the built-in one.
    ``whole_text`` tells that the document is such a licence and nothing else. Since a notice usually stands within
    other text, each paragraph and each line of the remaining documents is looked up in the same way. A changed word or
    a mention in mid-sentence matches nothing. The catalogue is broadcast, and no text is shuffled.

    A text that is null, empty or without a match has no licences and null terms. Texts of any length count whole. Rows
    with the same id, null included, are reported together. Other columns are ignored, and an empty table gives an empty
    result.
    """
    wordings = (
        [*get_known_license_texts(), *KNOWN_DIGESTS] if catalogue is None else catalogue
    )
    records = [
        (
            it.license,
            LICENSE_CATEGORIES.index(it.terms),
            isinstance(it, LicenseDigest),
            it[-1],
        )
        for it in wordings
    ]
    known = create_small_table(
        docs.sparkSession,
        records,
        "license string, strictness int, is_digest boolean, unit string",
    )
    canonical = normalize_license_text(col("unit"))
    digest = when(col("is_digest"), col("unit")).otherwise(sha2(canonical, 256))
    known = select_as(
        known.filter(canonical != ""),
        digest=digest,
        license="license",
        strictness="strictness",
    )

    text = regexp_replace(coalesce(text_column, lit("")), _COPYRIGHT_BLOCK_PATTERN, "")
    docs = select_as(docs, id=id_column, text=text)
    text = col("text")
    parts = array_distinct(
        concat(array(text), split(text, r"\n[ \t\r#*/;%>-]*+\n"), split(text, "\n"))
    )
    units = docs.select("id", posexplode(parts).alias("number", "unit"))
    digests = select_as(
        units,
        id="id",
        whole=col("number") == 0,
        digest=sha2(_normalize_body(col("unit")), 256),
    )
    looked_up = digests.join(broadcast(known), "digest", "left")

    found = col("license").isNotNull()
    finding = struct("license", "strictness")
    findings = (
        looked_up.filter(found | col("whole"))
        .groupBy("id")
        .agg(
            collect_set(when(found & col("whole"), finding)).alias("as_whole"),
            collect_set(when(found, finding)).alias("anywhere"),
        )
    )
    whole = size("as_whole") > 0
    counting = when(whole, col("as_whole")).otherwise(col("anywhere"))
    return findings.select(
        col("id").alias(id_column),
        sort_array(array_distinct(counting["license"])).alias("licenses"),
        get(lit(list(LICENSE_CATEGORIES)), array_max(counting["strictness"])).alias(
            "terms"
        ),
        whole.alias("whole_text"),
    )
