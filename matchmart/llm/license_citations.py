"""Extract licence names cited in a paragraph's title or grant clauses, ignoring incidental mentions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.llm.license_notices import (
    CITATION_WORDS,
    NEGATION_CUES,
    GRANT_CUES,
    SHORT_NAMES,
    names,
)
from matchmart.llm.spans import let

TITLE, GRANT = "title", "grant"

# Matches a negation cue and the rest of its clause. The input must start with a space.
# The pattern behaves the same in Python and Java.
NEGATED_CLAUSE_PATTERN = rf"(?s)(?:[\s(](?:{'|'.join(NEGATION_CUES)})|n['’]t)\b.*?(?=[,;:!?()]|\.\s|\b(?:and|but|except|unless)\b|$)"

FAMILY_BY_NAME = {
    " ".join(re.findall(r"\w+", name.lower())): family
    for name, family in [*names(), *zip(SHORT_NAMES, SHORT_NAMES)]
}

# The patterns below work on normalized text: each word is followed by a space, and `|` marks a clause boundary.
_CLAUSE_END = r"[,;:!?()\[\]|]|\.(?!\S)"
_FILLER = rf"(?:{'|'.join(CITATION_WORDS)}|v?\d+) "
_SHORT = "|".join(name.lower() for name in SHORT_NAMES)
_FULL = "|".join(
    sorted(
        FAMILY_BY_NAME.keys() - _SHORT.split("|"), key=lambda name: (-len(name), name)
    )
)
_NAME = rf"(?:{_FULL}|(?:{_SHORT})(?= (?:\||{_FILLER}|(?:{_FULL}|{_SHORT}) )))"
_NAMES = rf"{_NAME} (?:{_NAME} |{_FILLER}|\| (?=(?:{_FILLER})*+(?:\| )?(?:{_FILLER})*+{_NAME} ))*+"
_STANDALONE_CLAUSE = rf"(?:the )?(?!(?:{_SHORT}) \|){_NAMES}"
_TITLE = rf"^\| ({_STANDALONE_CLAUSE})(?=\||copyright )"
_GRANT_FORMS = (
    rf"(?:{'|'.join(GRANT_CUES)}) (?:[^| ]++ ){{0,7}}?{_NAMES}",
    rf"(?:licenses?|license identifier|under|either of) \| {_NAMES}",
    rf"{_NAMES}(?<=licensed )",
    rf"(?<=\| ){_STANDALONE_CLAUSE}(?=[| ]++$)",
)
# Also consume non-grant names, outside the capture group, to avoid rescanning a long list from each name.
_GRANT = rf"(?<= )(?:({'|'.join(_GRANT_FORMS)})|{_NAMES})"


def strip_negated_clauses(paragraph: Column) -> Column:
    """Lowercase a paragraph, normalize "licence" to "license", and replace negated clauses with "not"."""
    normalized = F.concat(
        F.lit(" "), F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens"))
    )
    return F.regexp_replace(normalized, NEGATED_CLAUSE_PATTERN, " not ")


def extract_citations(paragraph: Column) -> Column:
    """Return an array of citations with `family`, `name` and `evidence` (`TITLE` or `GRANT`), titles first."""
    delimited = F.concat(
        F.lit("| "),
        F.regexp_replace(strip_negated_clauses(paragraph), _CLAUSE_END, " | "),
        F.lit(" | "),
    )
    family_map = F.map_from_arrays(
        F.lit(list(FAMILY_BY_NAME)), F.lit(list(FAMILY_BY_NAME.values()))
    )

    def extract_matches(clauses: Column, pattern: str, evidence: str) -> Column:
        def build_citation(name: Column) -> Column:
            return F.struct(
                family_map[name].alias("family"),
                name.alias("name"),
                F.lit(evidence).alias("evidence"),
            )

        matched_text = F.concat(
            F.array_join(F.regexp_extract_all(clauses, F.lit(pattern), 1), "| "),
            F.lit("|"),
        )
        return F.transform(
            F.regexp_extract_all(matched_text, F.lit(rf"\b{_NAME}(?= )"), 0),
            build_citation,
        )

    def extract_titles_and_grants(clauses: Column) -> Column:
        return F.concat(
            extract_matches(clauses, _TITLE, TITLE),
            extract_matches(clauses, _GRANT, GRANT),
        )

    return let(
        F.regexp_replace(delimited, r"[^\p{L}\p{N}|]+", " "), extract_titles_and_grants
    )
