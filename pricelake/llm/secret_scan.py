"""Detect and redact credentials, with all rules combined into one automaton."""

import functools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.automata import BARRIER, compile_patterns
from pricelake.llm.columns import add_text_columns, unused_column_names
from pricelake.llm.texts import Texts, to_list_array


@dataclass(frozen=True)
class SecretRule:
    """A rule matching the prefix `lead` followed by a `value` of at least `min_length` characters.

    Matches of one rule are leftmost-longest and non-overlapping. The prefix is greedy. A match
    whose value is too short is dropped, but still consumes its input. The optional literal suffix
    `closer` must follow the value and is not part of the secret.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1
    closer: str = ""


# General-purpose credential patterns.
BASE_RULES = (
    SecretRule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        value=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published key and token formats. Lengths are enforced with `min_length` where possible, since
# counted repetition multiplies the states of the combined automaton.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule(
        "service_token",
        r"(gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]+",
        min_length=24,
    ),
    SecretRule("bearer", lead=r"Bearer +", value=r"[A-Za-z0-9+/_.=-]+", min_length=24),
    SecretRule(
        "url_password",
        lead=r"://[\w.%-]+:",
        value=r"[^\s/@\[\]]+",
        min_length=3,
        closer="@",
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_SECRETS_SCHEMA = (
    "secrets array<struct<kind string, start long, end long, value_start long>>"
)


class _SpanLocator:
    """Resolves one rule's match end offsets into spans."""

    def __init__(self, rule: SecretRule):
        self.pattern = f"(?:{rule.lead})(?:{rule.value}){re.escape(rule.closer)}"
        self.min_length = rule.min_length
        self.closer_bytes = len(rule.closer.encode())
        self.backward = compile_patterns([self.pattern], backwards=True)
        self.forward = compile_patterns([self.pattern], anchored=True)
        self.lead = compile_patterns([rule.lead], anchored=True)

    def spans(
        self, data: bytes, match_ends: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        end = 0
        for start in self.backward.match_starts(data, match_ends):
            if start >= end:
                end = self.forward.longest_match(data, start, len(data))
                value_end = end - self.closer_bytes
                value_start = self.lead.longest_match(data, start, value_end)
                if len(data[value_start:value_end].decode()) >= self.min_length:
                    yield start, value_end, value_start


class _SecretScanner:
    """Finds match end offsets for all rules in a single pass, then rescans only the matches."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.kinds = [rule.kind for rule in rules]
        self.locators = [_SpanLocator(rule) for rule in rules]
        self.combined = compile_patterns([locator.pattern for locator in self.locators])

    def _find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each secret's text index, rule index and span, ordered by start.

        A span holds the start, end and value start as byte offsets.
        """
        delimited = np.insert(texts.data, texts.bounds[1:], BARRIER)
        accept_masks = self.combined.accepted_after(delimited)
        last_offsets = np.flatnonzero(accept_masks)
        data = delimited.tobytes()
        matches = [
            (rule_index, *span)
            for rule_index, locator in enumerate(self.locators)
            for span in locator.spans(
                data,
                (
                    last_offsets[accept_masks[last_offsets] >> rule_index & 1 == 1] + 1
                ).tolist(),
            )
        ]
        matches = np.array(
            sorted(matches, key=lambda secret: secret[1]), np.int64
        ).reshape(-1, 4)
        text_indices = np.searchsorted(
            texts.bounds[1:] + np.arange(len(texts)), matches[:, 1]
        )
        return text_indices, matches[:, 0], matches[:, 1:] - text_indices[:, None]

    def secrets(self, texts: Texts) -> pa.ListArray:
        text_indices, rule_indices, spans = self._find(texts)
        fields = pa.array(self.kinds, pa.string()).take(
            rule_indices
        ), *texts.code_points(spans.T, text_indices)
        secrets = pa.StructArray.from_arrays(
            fields, ["kind", "start", "end", "value_start"]
        )
        return to_list_array(
            secrets, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    def redacted(self, texts: Texts, mask: str) -> list[str | None]:
        """Return each text with its secret values masked, or None for a text without secrets."""
        text_indices, _, spans = self._find(texts)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        results = [None] * len(texts)
        for text_index in np.unique(text_indices):
            unmasked_parts, cursor = [], texts.bounds[text_index]
            for start, end in sorted(
                spans[offsets[text_index] : offsets[text_index + 1], [2, 1]].tolist()
            ):
                if start > cursor or not unmasked_parts:
                    unmasked_parts.append(texts.data[cursor:start])
                cursor = max(cursor, end)
            unmasked_parts.append(texts.data[cursor : texts.bounds[text_index + 1]])
            results[text_index] = mask.join(
                str(part, "utf-8") for part in unmasked_parts
            )
        return results


@functools.lru_cache(maxsize=4)
def _get_scanner(rules: tuple[SecretRule, ...]) -> _SecretScanner:
    return _SecretScanner(rules)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, column: str = "text"
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start`, `end` and `value_start` of every match.

    Offsets are in code points and the end is exclusive. Secrets are sorted by start, with ties
    broken by rule order; matches of different rules may overlap. A null or empty text gets an empty
    list. There is no shuffle. Duplicate rows get identical results and empty input gives empty
    output.
    """
    scanner = _get_scanner(tuple(rules))
    return add_text_columns(
        docs, column, _SECRETS_SCHEMA, lambda texts: [scanner.secrets(texts)]
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
    column: str = "text",
) -> DataFrame:
    """Replace each secret value with `mask`; overlapping or adjacent values share one mask.

    No rows are dropped. Null texts, texts without secrets and all other columns are unchanged.
    """
    scanner, (masked_col,) = _get_scanner(tuple(rules)), unused_column_names(
        docs, "masked"
    )
    scanned_df = add_text_columns(
        docs,
        column,
        f"{masked_col} string",
        lambda texts: [scanner.redacted(texts, mask)],
    )
    return scanned_df.withColumn(column, F.coalesce(masked_col, column)).drop(
        masked_col
    )
