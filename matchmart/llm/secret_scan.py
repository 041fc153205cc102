"""Detect credentials in text and distinguish live secrets from examples by owner count.

A value that appears under many owners was copied from documentation or a template. A random-looking
value with a single owner is probably a real key. Candidates are therefore hashed, and distinct
repositories and owners are counted per hash across the corpus. Only hashes and positions are
shuffled, and only built-in Spark functions are used.
"""

from collections.abc import Mapping
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.spans import let, merge_spans, replace_spans
from matchmart.operators.membership import with_membership
from matchmart.operators.skew import prepare_skew_join_lookup
from matchmart.runtime import materialize_as_table


class SecretRule(NamedTuple):
    """A secret detection rule. Capture group `group` of `pattern` holds the value and must end the match.

    Matches of a `base` rule are always reported; other matches only if classified as live or shared.
    The ownership counts are what make those broader patterns usable.
    """

    kind: str
    pattern: str
    group: int
    min_length: int
    base: bool


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
        True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", 0, 18, True),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16, True),
    # A long mixed-case token containing a digit, typical of API keys and bearer tokens.
    SecretRule(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])(?=[\w+-]*\d)[\w+-]+",
        0,
        24,
        False,
    ),
    SecretRule("login", r"://[^\s/:@]*+:([^\s/@]++)(?=@)", 1, 8, False),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])(?=\s*+-----END)",
        1,
        64,
        False,
    ),
)

# Replacement text for each verdict. Examples are masked too, since a leaked key can also be widely copied.
MASKS = MappingProxyType(
    {"example": "[EXAMPLE]", "shared": "[SECRET]", "live": "[SECRET]"}
)

_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{4}|0{8}|123456|abcdefg"
_MIN_DISTINCT_CHARACTERS = 8


class OwnershipConfig(NamedTuple):
    """Owner and repository column names, and the minimum counts for classifying a value as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 3


def _passes_prefilter(text: Column, rule: SecretRule) -> Column:
    """Return a cheap predicate that holds for every text with a matching value of at least `rule.min_length`.

    The full patterns try alternations or lookarounds at every character. Prefilters reject most in one comparison.
    """
    min_length = rule.min_length
    half_length = rule.min_length // 2
    prefilters = {
        "assign": text.rlike(rf"""[:=] *+["']?[\w+/.=-]{{{min_length}}}"""),
        "access": text.contains("AKIA"),
        "hex": text.rlike(rf"\p{{XDigit}}{{{min_length}}}"),
        # Wherever the digit occurs, at least half of the value lies on one side of it.
        "opaque": text.rlike(
            rf"\d(?:[\w+-]{{{half_length}}}|(?<=[\w+-]{{{half_length}}}\d))"
        ),
        "login": text.contains("://"),
    }
    return prefilters.get(rule.kind, F.lit(True))


def _extract_matches(text: Column, rule_index: int) -> Column:
    """Extract a rule's leftmost non-overlapping matches. `advance` is the distance between consecutive match ends."""
    rule = SECRET_RULES[rule_index]

    def build_match_struct(
        match: Column, match_index: Column, gap: Column, value: Column
    ) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            match_index.alias("place"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("match_length"),
            F.length(value).alias("length"),
            F.unhex(F.sha2(value, 256)).alias("value_hash"),
            _has_character_diversity(value).alias("varied"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("placeholder"),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.split(text, rule.pattern)
        values = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        return let(
            F.when(
                F.size(matches) > 0,
                F.struct(gaps.alias("gaps"), values.alias("values")),
            ),
            lambda parts: F.transform(
                matches,
                lambda match, i: build_match_struct(
                    match, i, parts["gaps"][i], parts["values"][i]
                ),
            ),
        )

    prefiltered_text = F.when(_passes_prefilter(text, rule), text).otherwise("")
    return let(
        F.regexp_extract_all(prefiltered_text, F.lit(rule.pattern), 0), annotate_matches
    )


def _has_character_diversity(value: Column) -> Column:
    has_enough_distinct = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return has_enough_distinct & value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def _get_rule_field(field: str) -> Column:
    return F.lit([getattr(rule, field) for rule in SECRET_RULES])[F.col("rule")]


def _scan_documents(
    documents: DataFrame, payload: Column, ownership: OwnershipConfig
) -> DataFrame:
    """Run the patterns once and materialize each row's matches, with a `row_no` to distinguish duplicate rows."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned = documents.select(
        payload.alias("row"),
        F.col(ownership.owner).cast("string").alias("owner"),
        F.col(ownership.repository).cast("string").alias("repository"),
        F.concat(
            *(
                _extract_matches(text, rule_index)
                for rule_index in range(len(SECRET_RULES))
            )
        ).alias("matches"),
    )
    return materialize_as_table(
        scanned.withColumn("row_no", F.monotonically_increasing_id())
    )


def _count_repos_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per hash, aggregating in stages to avoid skew on common values."""
    locations = candidates.select("value_hash", "owner", "repository").distinct()
    repos_per_owner = locations.groupBy("value_hash", "owner").count()
    return repos_per_owner.groupBy("value_hash").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _with_findings(scanned: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Classify the matches and return each scanned `row` with its `findings`."""
    matches = scanned.select("row_no", "owner", "repository", F.inline("matches"))
    meets_min_length = F.col("length") >= _get_rule_field("min_length")
    running_window = (
        Window.partitionBy("row_no", "rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = matches.withColumn("end", F.sum("advance").over(running_window)).where(
        meets_min_length
    )
    with_counts = candidates.join(
        prepare_skew_join_lookup(
            _count_repos_and_owners(matches.where(meets_min_length))
        ),
        "value_hash",
    )

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_widely_copied = (n_owners >= ownership.example_owners) & (
        n_repositories >= ownership.example_repositories
    )
    is_diverse = F.col("varied")
    is_placeholder = F.col("placeholder")
    verdict = (
        F.when(is_widely_copied & (is_diverse | is_placeholder), "example")
        .when(~is_diverse | is_placeholder, "unlikely")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    finding_struct = F.struct(
        (F.col("end") - F.col("length")).alias("start"),
        "rule",
        "end",
        (F.col("end") - F.col("match_length")).alias("match_start"),
        _get_rule_field("kind").alias("kind"),
        _get_rule_field("base").alias("base"),
        verdict.alias("verdict"),
        "n_repositories",
        "n_owners",
    )
    reportable = with_counts.where(
        _get_rule_field("base") | verdict.isin("live", "shared")
    )
    findings_by_row = reportable.groupBy("row_no").agg(
        F.sort_array(F.collect_list(finding_struct)).alias("findings")
    )
    findings = F.transform(
        F.coalesce("findings", F.array()), lambda finding: finding.dropFields("rule")
    )
    return scanned.join(findings_by_row, "row_no", "left").select(
        "row", findings.alias("findings")
    )


def find_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return `doc_id` and `findings` for each row, including duplicates. Null and empty texts have no findings.

    A finding holds the value's `start` and `end` in code points, its rule's `kind` and `base`, the
    `n_repositories` and `n_owners` containing the value, and a `verdict`. A random-looking value is `live`
    with one owner, `shared` with a few and an `example` if widely copied, as is a widely copied placeholder.
    Anything else, such as a long number, is `unlikely`. Findings are sorted by start, then in `SECRET_RULES` order.
    All null owners count as one, as do an owner's null repositories. `match_start` is the start of the full
    regex match, which for an assignment is its keyword.

    Texts are scanned in full, other columns are ignored, and empty input returns no rows.
    """
    return _with_findings(
        _scan_documents(documents, F.col("doc_id"), ownership), ownership
    ).withColumnRenamed("row", "doc_id")


def _merge_mask_spans(findings: Column, masks: Mapping[str, str]) -> Column:
    """Merge overlapping or adjacent findings that have a mask. Each span takes the `mask` of its first finding."""

    def build_boundary(position: Column, priority: Column) -> Column:
        return F.struct(
            position.alias("place"), priority.cast("int").alias("preference")
        )

    def to_prioritized_span(finding: Column) -> Column:
        start = build_boundary(
            finding["start"], F.array_position(F.lit(list(masks)), finding["verdict"])
        )
        return F.struct(
            start.alias("start"),
            build_boundary(finding["end"], F.lit(len(masks))).alias("end"),
        )

    def with_mask(span: Column) -> Column:
        mask = F.element_at(F.lit(list(masks.values())), span["start"]["preference"])
        return F.struct(
            span["start"]["place"].alias("start"),
            span["end"]["place"].alias("end"),
            mask.alias("mask"),
        )

    to_mask = F.filter(findings, lambda finding: finding["verdict"].isin(*masks))
    return F.transform(
        merge_spans(F.transform(to_mask, to_prioritized_span)), with_mask
    )


def mask_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    masks: Mapping[str, str] = MASKS,
) -> DataFrame:
    """Replace each `find_secrets` finding in `text` with its verdict's mask, if any, keeping all rows and columns.

    When findings share a start, the verdict listed first in `masks` takes precedence. Texts are scanned in full,
    and those without a candidate, including null and empty ones, pass through unchanged without a shuffle.
    Duplicate rows are preserved, the other columns may have any names, and empty input returns no rows.
    """

    def has_candidate(text: Column) -> Column:
        rule_matches = (
            _passes_prefilter(text, rule) & text.rlike(rule.pattern)
            for rule in SECRET_RULES
        )
        return F.coalesce(F.greatest(*rule_matches), F.lit(False))

    candidate_docs = _scan_documents(
        documents.where(has_candidate(F.col("text").cast("string"))),
        F.struct("*"),
        ownership,
    )
    text = F.col("row.text").cast("string")
    masked_text = replace_spans(
        text, _merge_mask_spans(F.col("findings"), masks), lambda span: span["mask"]
    )
    masked_docs = _with_findings(candidate_docs, ownership).select(
        F.col("row").withField("text", masked_text).alias("row")
    )

    # Check against the candidate documents' hashes to avoid rerunning the patterns on the other texts.
    text_hash = F.xxhash64(text).alias("text_hash")
    hashed_docs = documents.select(F.struct("*").alias("row")).select("row", text_hash)
    hashed_docs, may_have_candidate = with_membership(
        hashed_docs, candidate_docs.select(text_hash), "text_hash"
    )
    return (
        hashed_docs.where(~(may_have_candidate & has_candidate(text)))
        .select("row.*")
        .union(masked_docs.select("row.*"))
    )
