"""Secret detection with regex rules and sliding-window entropy, using only built-in Spark functions.

All expressions are row-level, so there is no shuffle, null ids and duplicate rows pass through, and empty input
produces an empty result. A null text has no secrets, and texts are scanned in full regardless of length.
"""

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstide.llm.corpus import sanitize_text
from newstide.llm.spans import let, regex_match_spans, merged, span

# Fixed-point scale for entropy sums, so that rounding errors do not accumulate.
UNITS_PER_BIT = 1 << 20


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports capture ``group`` of each ``pattern`` match as a secret.

    A match whose group is shorter than ``min_length`` is discarded but still consumes the matched text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy detection settings for runs of characters from ``alphabet``.

    Any ``window`` consecutive characters with at least ``min_bits`` of entropy per character are flagged as a secret.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Random windows have about 4.25 (base64) and 3.5 (hex) bits of entropy per character.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
)

# Known false positives: word-based identifiers and paths, numbers, UUIDs, alphabet sequences and placeholders.
ALLOWLIST_PATTERNS = (
    "^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_+-][0-9]*+)++$",
    "^[0-9]+$",
    "^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "(?i)abcdefghijklmnop|0123456789abcdef",
    "(?i)example|placeholder",
)


@dataclass(frozen=True)
class Scanner:
    """Detects secrets by regex and entropy. The ``allowed`` patterns suppress entropy matches, but not rule matches.

    With ``whole_matches``, a rule's span covers its whole match (e.g. a name and its value) instead of just the secret.
    """

    rules: tuple[SecretRule, ...] = RULES
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS
    whole_matches: bool = False

    def spans(self, text: Column) -> Column:
        """Return each secret's ``start, end, kind`` with code point offsets, sorted by start, then detector order."""
        kinds = F.lit([detector.kind for detector in (*self.rules, *self.classes)])

        def to_sort_keys(matches: Column, rank: int) -> Column:
            return F.transform(
                matches,
                lambda match: F.array(match["start"], F.lit(rank), match["end"]),
            )

        def scan(sanitized_text: Column) -> Column:
            detections = [
                _rule_spans(sanitized_text, rule, self.whole_matches)
                for rule in self.rules
            ]
            detections += [
                _entropy_spans(sanitized_text, char_class, self.allowed)
                for char_class in self.classes
            ]
            sorted_keys = F.sort_array(
                F.concat(
                    *(
                        to_sort_keys(matches, rank)
                        for rank, matches in enumerate(detections)
                    )
                )
            )
            return F.transform(
                sorted_keys,
                lambda key: span(key[0], key[2], kinds[key[1]].alias("kind")),
            )

        return let(sanitize_text(text), scan)


def scan_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column (see ``Scanner.spans``), replacing any existing column with that name."""
    return docs.withColumn("secrets", scanner.spans(docs[text_col]))


def redact_secrets(
    docs: DataFrame,
    scanner: Scanner = Scanner(),
    marker: str = "<SECRET>",
    text_col: str = "text",
) -> DataFrame:
    """Replace each merged secret span with ``marker``. Texts without secrets, nulls and other columns are unchanged."""
    text = docs[text_col]

    def replace_spans(spans: Column, utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_order_mark = F.lit(bytes.fromhex("0000feff"))
            return F.decode(
                F.concat(
                    byte_order_mark,
                    F.substr(utf32_text, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text))
        return F.array_join(F.zip_with(starts, ends, slice_text), marker)

    def redact(matches: Column) -> Column:
        # UTF-32 is fixed-width (four bytes per character), so slicing does not need to scan the preceding text.
        inputs = F.struct(
            merged(matches).alias("stretches"),
            F.encode(sanitize_text(text), "UTF-32").alias("wide"),
        )
        return F.when(
            F.size(matches) > 0,
            let(inputs, lambda x: replace_spans(x["stretches"], x["wide"])),
        ).otherwise(text)

    return docs.withColumn(text_col, let(scanner.spans(text), redact))


def _rule_spans(text: Column, rule: SecretRule, whole_matches: bool) -> Column:
    matches = F.filter(
        regex_match_spans(text, rule.pattern, rule.group),
        lambda match: match["end"] - match["start"] >= rule.min_length,
    )
    return (
        F.transform(matches, lambda match: span(match["match_start"], match["end"]))
        if whole_matches
        else matches
    )


def _entropy_spans(
    text: Column, char_class: CharacterClass, allowlist: tuple[str, ...]
) -> Column:
    runs = regex_match_spans(
        text, f"[{_to_regex_ranges(char_class.alphabet)}]{{{char_class.window},}}"
    )
    allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowlist) or "(?!)"

    def scan_run(run: Column) -> Column:
        codes = F.transform(
            F.split(run["value"], ""),
            lambda char: F.instr(F.lit(char_class.alphabet), char) - 1,
        )
        return let(
            codes,
            lambda bound_codes: _find_high_entropy_spans(
                bound_codes, run["start"], char_class
            ),
        )

    return F.flatten(
        F.transform(
            F.filter(runs, lambda run: ~run["value"].rlike(allowlist_regex)), scan_run
        )
    )


def _find_high_entropy_spans(
    codes: Column, offset: Column, char_class: CharacterClass
) -> Column:
    """Slide a window over one candidate and return the merged spans covered by high-entropy windows.

    A window of ``n`` characters with counts ``c`` has entropy ``log n - mass / n``, where ``mass`` is the sum of
    ``c log c``. Each step changes two counts, so the mass is updated incrementally from those two terms.
    """
    window = char_class.window
    masses = [
        round(count * math.log2(count or 1) * UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    mass_deltas = F.lit([after - before for before, after in zip(masses, masses[1:])])
    # Allow one unit of rounding error per character, so that a window exactly at the threshold is flagged.
    max_mass = window * (
        math.floor((math.log2(window) - char_class.min_bits) * UNITS_PER_BIT) + 1
    )

    def slide_window(state: Column, incoming: Column) -> Column:
        counts = state["counts"]
        position = state["at"]
        last_span = state["last"]
        outgoing = F.coalesce(F.get(codes, position - window), F.lit(-1))
        removed_mass = F.when(
            outgoing >= 0, mass_deltas[counts[outgoing] - 1]
        ).otherwise(0)
        mass = state["mass"] + F.when(
            incoming != outgoing, mass_deltas[counts[incoming]] - removed_mass
        ).otherwise(0)
        is_high_entropy = (position >= window - 1) & (mass <= max_mass)
        start = offset + position + 1 - window
        end = offset + position + 1
        has_gap = start > last_span["end"]
        return _window_state(
            position + 1,
            _update_counts(_update_counts(counts, outgoing, -1), incoming, 1),
            mass,
            F.when(
                is_high_entropy,
                span(F.when(has_gap, start).otherwise(last_span["start"]), end),
            ).otherwise(last_span),
            F.when(
                is_high_entropy & has_gap, F.array_append(state["closed"], last_span)
            ).otherwise(state["closed"]),
        )

    def finalize_spans(state: Column) -> Column:
        return F.filter(
            F.array_append(state["closed"], state["last"]), lambda x: x["start"] >= 0
        )

    sentinel = span(F.lit(-1), F.lit(-1))
    initial_state = _window_state(
        F.lit(0),
        F.array_repeat(F.lit(0), len(char_class.alphabet)),
        F.lit(0),
        sentinel,
        F.array(sentinel),
    )
    span_type = "struct<start:int, end:int>"
    typed_state = initial_state.cast(
        f"struct<at:int, counts:array<int>, mass:bigint, last:{span_type}, closed:array<{span_type}>>"
    )
    return F.aggregate(codes, typed_state, slide_window, finalize_spans)


def _window_state(*fields: Column) -> Column:
    return F.struct(
        *(
            field.alias(name)
            for field, name in zip(fields, ["at", "counts", "mass", "last", "closed"])
        )
    )


def _update_counts(counts: Column, code: Column, delta: int) -> Column:
    return let(
        code,
        lambda bound_code: F.transform(
            counts, lambda n, i: F.when(i == bound_code, n + delta).otherwise(n)
        ),
    )


def _to_regex_ranges(alphabet: str) -> str:
    """Convert an alphabet to regex character ranges, which match much faster than individual characters."""
    code_points = set(map(ord, alphabet))
    starts, ends = (
        sorted(chr(point) for point in code_points if point + step not in code_points)
        for step in (-1, 1)
    )
    return "".join(
        f"{re.escape(start)}-{re.escape(end)}" for start, end in zip(starts, ends)
    )
