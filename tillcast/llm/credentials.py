"""Detect secrets and link nearby parts of a credential.

A user name, host or short password is too common to report on its own, but forms a usable credential next to
a complementary part. Weak candidates are therefore reported only when an interval join finds such a part.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.frames import DOCUMENT_KEY_COLUMNS, attach, document_key, let
from tillcast.session import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"
MAX_LINK_DISTANCE = 200


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of credential part.

    Group 1 of ``pattern`` captures the part. It must end the match and have ``min_length`` to ``max_length`` characters.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    max_length: int = 2**31 - 1
    weak: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_URL_USERINFO_CHAR = r"[^\s:@/]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"

# Rule order breaks ties between parts with the same start offset.
RULES = (
    Rule("assign", SECRET, _ASSIGNMENT, min_length=12),
    Rule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{14,})"),
    Rule("hex", SECRET, r"([0-9a-f]{16,})"),
    Rule("short_secret", SECRET, _ASSIGNMENT, min_length=4, max_length=11, weak=True),
    Rule(
        "opaque_key",
        SECRET,
        r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/])(?<![0-9a-f]{40})",
        weak=True,
    ),
    Rule(
        "url_password",
        SECRET,
        rf"://{_URL_USERINFO_CHAR}++:([^\s@/]++)(?=@)",
        weak=True,
    ),
    Rule(
        "url_user",
        IDENTIFIER,
        rf"://({_URL_USERINFO_CHAR}++)(?=:[^\s@/]++@)",
        weak=True,
    ),
    Rule(
        "user",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|client_?id){_ASSIGNMENT_OPERATOR}([\w.@-]*\w)",
        weak=True,
    ),
    Rule("url_host", ENDPOINT, rf"://(?:[^\s@/]++@)?({_HOST})", weak=True),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?![a-z]+://)({_HOST})",
        weak=True,
    ),
    Rule(
        "scope", BOUNDARY, r"(\n[\x20\t\r]*+(?:\n|\[[^\]\n]{1,80}\][\x20\t\r]*+(?=\n)))"
    ),
)
STRONG_KINDS = [rule.kind for rule in RULES if not rule.weak and rule.role != BOUNDARY]


def _extract_matches(rule_index: int, rule: Rule) -> Column:
    """Return each match's end offset relative to the previous match's end, ``whole`` length and captured ``length``."""

    def to_match_structs(match_array: Column) -> Column:
        gaps = F.split("text", rule.pattern)
        parts = F.regexp_extract_all("text", F.lit(rule.pattern), 1)
        return F.transform(
            F.arrays_zip(
                gaps.alias("gap"), match_array.alias("match"), parts.alias("part")
            ),
            lambda segment, i: F.struct(
                F.lit(rule_index).alias("rule"),
                i.alias("nth"),
                (F.length(segment["gap"]) + F.length(segment["match"])).alias(
                    "advance"
                ),
                F.length(segment["match"]).alias("whole"),
                F.length(segment["part"]).alias("length"),
            ),
        )

    matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
    return let(
        matches,
        lambda arr: F.when(F.size(arr) > 0, to_match_structs(arr)).otherwise(F.array()),
    )


def _get_rule_field(field: str) -> Column:
    return F.get(F.lit([getattr(rule, field) for rule in RULES]), F.col("rule")).alias(
        field
    )


def find_candidate_parts(docs: DataFrame) -> DataFrame:
    """Return all candidate credential parts with their code point offsets and scope index.

    Every linked pair includes a secret, so only the strong rules need to run on texts without one.
    """

    def apply_rules(predicate: Callable[[Rule], bool]) -> list[Column]:
        return [
            _extract_matches(rule_index, rule)
            for rule_index, rule in enumerate(RULES)
            if predicate(rule)
        ]

    def add_non_secret_matches(secrets: Column) -> Column:
        strong = apply_rules(
            lambda rule: rule.role != SECRET and rule.kind in STRONG_KINDS
        )
        contextual = apply_rules(
            lambda rule: rule.role != SECRET and rule.kind not in STRONG_KINDS
        )
        return F.concat(
            *strong,
            F.when(F.size(secrets) > 0, F.concat(secrets, *contextual)).otherwise(
                secrets
            ),
        )

    all_matches = let(
        F.concat(*apply_rules(lambda rule: rule.role == SECRET)), add_non_secret_matches
    )
    matches = docs.select(*document_key(), all_matches.alias("matches"))
    exploded = matches.select(*DOCUMENT_KEY_COLUMNS, F.inline_outer("matches")).filter(
        F.col("length").isNotNull()
    )
    deduped = exploded.distinct().repartition(*DOCUMENT_KEY_COLUMNS)
    with_end = deduped.withColumn(
        "end",
        F.sum("advance").over(
            Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "rule").orderBy("nth")
        ),
    )
    parts = with_end.filter(
        F.col("length").between(
            _get_rule_field("min_length"), _get_rule_field("max_length")
        )
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "rule",
        (F.col("end") - F.col("whole")).alias("match_start"),
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        _get_rule_field("role"),
    )
    scope = F.count_if(F.col("role") == BOUNDARY).over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start")
    )
    return parts.withColumn("scope", scope).filter(F.col("role") != BOUNDARY)


def link_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``partner``: the start of the nearest complementary part within ``reach`` in the same scope, or null.

    The interval join runs as an equi-join on bins of ``reach`` characters. The number of parts per bin is
    bounded, so runtime stays linear in document length even when matches are dense.
    """

    def explode_bins(*offsets: Column) -> Column:
        return F.explode(
            F.array_distinct(F.array(*(F.floor(offset / reach) for offset in offsets)))
        ).alias("cell")

    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == SECRET
    probes = parts.select(
        "*",
        (~is_secret).alias("secret"),
        explode_bins(start - reach, start, end, end + reach),
    )
    candidates = parts.select(
        *DOCUMENT_KEY_COLUMNS,
        "scope",
        is_secret.alias("secret"),
        explode_bins(start, end),
        start.alias("from"),
        end.alias("to"),
    )
    gap = F.greatest(F.col("from") - end, start - F.col("to"))
    nearest = F.min(F.when(gap.between(0, reach), F.struct(gap, "from")))["from"]
    joined = probes.join(
        candidates.hint("merge"),
        [*DOCUMENT_KEY_COLUMNS, "scope", "secret", "cell"],
        "left",
    )
    return joined.groupBy(*parts.columns).agg(nearest.alias("partner"))


def find_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add ``secrets``: all credential parts in each text, sorted by start offset and then by ``RULES`` order.

    Each part has a ``kind``, a ``role``, and the ``start`` and exclusive ``end`` of its value in code points.
    ``match_start`` includes any matched prefix, such as ``password=``. ``partner`` is the start of the
    nearest complementary part. A secret pairs with an identifier or an endpoint, and vice versa,
    if they do not overlap, are at most ``reach`` characters apart and share a scope.
    Blank lines and ``[section]`` lines end a scope. Strong parts are always reported, weak ones only with
    a partner. Distance ties go to the earlier partner.

    A null or empty text yields an empty array, and long texts are not truncated. Rows with a null or
    duplicate id each get the result for their own text. An existing ``secrets`` column is replaced and
    all other columns are preserved. Empty input produces empty output.
    """
    linked = link_parts(stage(find_candidate_parts(docs)), reach)
    reported = linked.filter(~_get_rule_field("weak") | F.col("partner").isNotNull())
    part = F.struct(
        _get_rule_field("kind"), "role", "match_start", "start", "end", "partner"
    ).alias("part")
    sorted_parts = F.sort_array(F.collect_list(F.struct("start", "rule", part)))["part"]
    with_secrets = attach(
        docs,
        reported.groupBy(*DOCUMENT_KEY_COLUMNS).agg(sorted_parts.alias("secrets")),
        "secrets",
    )
    return with_secrets.withColumn("secrets", F.coalesce("secrets", F.array()))
