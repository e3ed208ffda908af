"""Secret detection and redaction using only DataFrame operations.

Three regexes match known credential formats. In addition, every long token is run through a set of randomness tests,
and those that pass are reported as `random`, subject to false discovery rate (FDR) control.
Text is never shuffled: one pass aggregates scores across the corpus, and a second processes each row independently.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    encode,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from leasetally.llm.randomness import (
    bind_once,
    detect_encoding,
    randomness_z_score,
    normal_upper_tail,
)

# Secret kind -> (regex, trailing capture group that holds the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")
LONG_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
WORD_OR_NUMBER_PATTERN = r"\A(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)\z"
# Z-scores are quantised to integer grades. Above the top grade, the tail probability is negligible for any corpus.
GRADES_PER_DEVIATION, TOP_GRADE = 20, 200


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add `secrets`, an array of (start, end, kind) spans in `text`, sorted by start and then by SECRET_KINDS order.

    Offsets are zero-based code points, and the end is exclusive. Matches of one kind are leftmost and non-overlapping,
    but a secret can match several kinds. An assignment's span covers both its name and its value.

    Every row is kept and scanned in full, regardless of length. Null or empty text has no secrets. Duplicate rows get
    the same result. No other column is read, so nulls elsewhere have no effect. An existing `secrets` column is
    overwritten. Empty input produces an empty result.
    """
    return docs.withColumn("secrets", _find_secret_spans(docs, false_discovery_rate))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace the secrets that `scan_secrets` finds with `mask`, keeping all rows, columns and assignment names."""
    text = col("text")
    secrets = _find_secret_spans(docs, false_discovery_rate, values_only=True)
    redacted = bind_once(
        secrets,
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(
            text
        ),
    )
    return docs.withColumn("text", redacted)


def _find_secret_spans(
    docs: DataFrame, false_discovery_rate: float, values_only: bool = False
) -> Column:
    text = coalesce("text", lit(""))
    spans = [
        _to_labelled_spans(kind, _match_secret_pattern(text, *spec, values_only))
        for kind, spec in SECRET_PATTERNS.items()
    ]
    if thresholds := _compute_fdr_thresholds(docs, false_discovery_rate):
        spans.append(
            _to_labelled_spans("random", _find_random_tokens(text, thresholds))
        )
    return transform(sort_array(concat(*spans)), lambda span: span.dropFields("rank"))


def _compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum grade to report for each test family, using the Benjamini-Hochberg step-up procedure.

    A family groups tokens with the same encoding and similar length, so a large number of short identifiers raises the
    threshold only for short tokens. All tokens are counted, but the collected histogram is bounded by the number of
    encodings, log2 length buckets and grades.
    """
    tokens = docs.select(
        explode(regexp_extract_all("text", lit(LONG_TOKEN_PATTERN), 0)).alias("token")
    )
    counts_by_family = defaultdict(dict)
    for score, count in (
        tokens.select(_score_token(col("token")).alias("test"))
        .groupBy("test")
        .count()
        .collect()
    ):
        if score:
            counts_by_family[score.family][score.grade] = count
    thresholds = {}
    for family, counts in counts_by_family.items():
        discoveries, total = 0, sum(counts.values())
        for grade in sorted(counts, reverse=True):
            discoveries += counts[grade]
            if (
                grade > 0
                and normal_upper_tail(grade / GRADES_PER_DEVIATION)
                <= false_discovery_rate * discoveries / total
            ):
                thresholds[family] = grade
    return thresholds


def _score_token(token: Column) -> Column:
    """Return a token's (family, grade), or null if it is a plain word or number or matches no encoding."""

    def build_score(encoding: Column) -> Column:
        family = concat_ws(" ", encoding, length(F.bin(length(token))))
        grade = floor(randomness_z_score(token, encoding) * GRADES_PER_DEVIATION)
        clipped = greatest(least(grade, lit(TOP_GRADE)), lit(0))
        return when(
            encoding.isNotNull(), struct(family.alias("family"), clipped.alias("grade"))
        )

    return when(
        ~token.rlike(WORD_OR_NUMBER_PATTERN),
        bind_once(detect_encoding(token), build_score),
    )


def _find_random_tokens(text: Column, thresholds: Mapping[str, int]) -> Column:
    min_grades = create_map(
        *(lit(item) for pair in thresholds.items() for item in pair)
    )
    return F.filter(
        _find_regex_matches(text, LONG_TOKEN_PATTERN),
        lambda match: bind_once(
            _score_token(match.value),
            lambda score: score.grade >= try_element_at(min_grades, score.family),
        ),
    )


def _match_secret_pattern(
    text: Column, pattern: str, group: int, min_length: int, values_only: bool
) -> Column:
    def extract_secret(match: Column) -> Column:
        return regexp_extract(match.value, pattern, group)

    matches = F.filter(
        _find_regex_matches(text, pattern),
        lambda match: length(extract_secret(match)) >= min_length,
    )
    return (
        transform(
            matches, lambda match: match.withField("value", extract_secret(match))
        )
        if values_only
        else matches
    )


def _to_labelled_spans(kind: str, matches: Column) -> Column:
    def to_span(match: Column) -> Column:
        start = match.end - length(match.value)
        rank = lit(SECRET_KINDS.index(kind))
        return struct(
            start.alias("start"),
            rank.alias("rank"),
            match.end.alias("end"),
            lit(kind).alias("kind"),
        )

    return transform(matches, to_span)


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return each match's text as `value` and its `end` offset, derived from the lengths of the matches and gaps."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        ends = when(
            size(values) > 0, bind_once(segment_lengths, _prefix_sums)
        ).otherwise(array())
        return zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums by doubling the stride, since appending element by element takes quadratic time."""
    strides = transform(
        sequence(lit(0), floor(log2(size(values)))), lambda k: F.pow(2, k).cast("int")
    )
    return aggregate(
        strides,
        values,
        lambda sums, stride: transform(
            sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0))
        ),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the spans with `mask`, merging any that overlap or are adjacent.

    With starts and ends sorted independently, text is outside all spans exactly where an end precedes the next start.
    """
    ends = concat(array(lit(0)), sort_array(spans.end))
    starts = concat(sort_array(spans.start), array(length(text)))
    candidate_gaps = zip_with(
        ends,
        starts,
        lambda end, start: struct(end.alias("at"), (start - end).alias("size")),
    )
    gaps = F.filter(
        candidate_gaps, lambda gap, i: (gap.size > 0) | (i == 0) | (i == size(spans))
    )

    # UTF-32 allows O(1) indexing by code point. The decoder strips one byte order mark, so prepend one to each gap.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        return decode(
            concat(
                lit(b"\0\0\xfe\xff"), substring(utf32, 4 * gap.at + 1, 4 * gap.size)
            ),
            "UTF-32",
        )

    unmasked_segments = bind_once(
        encode(text, "UTF-32"),
        lambda utf32: transform(gaps, lambda gap: extract_gap(utf32, gap)),
    )
    return array_join(unmasked_segments, mask)
