"""Lexicon and regex voters: noisy labelling functions for toxicity."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickvault.llm.tasks import strings

# Abusive English terms. A term ending in STEM_WILDCARD matches any word with that prefix.
STEM_WILDCARD = "*"
LEXICONS = {
    "name_calling": (
        "idiot*",
        "moron*",
        "imbecile*",
        "loser",
        "losers",
        "clown",
        "jerk",
        "dimwit*",
        "cretin*",
    ),
    "contempt": (
        "stupid",
        "pathetic",
        "worthless",
        "disgusting",
        "brainless",
        "despicable",
        "dumb",
    ),
    "dehumanising": (
        "scum",
        "scumbag*",
        "trash",
        "vermin",
        "filth",
        "subhuman*",
        "lowlife*",
    ),
    "profanity": (
        "fuck*",
        "motherfuck*",
        "shit",
        "shitty",
        "bullshit",
        "asshole*",
        "bastard*",
        "bitch*",
    ),
}
# RE2 patterns for abusive English phrases and writing styles associated with abuse.
PATTERNS = {
    "direct_insult": r"(?i)\byou(?:'re| are)? (?:such |just |so )?(?:an? )?(?:idiot|moron|loser|stupid|pathetic|ugly)",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|(?:nobody|no one) (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:kill yourself|(?:i|we)(?:'ll| will) (?:kill|hurt|destroy) you|deserves? to die)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|[i1]d[i1]0t|m0r0n)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!{2,}",
}
# Pooled voters combine all lexicons. Thresholds are (minimum hits within WINDOW_WORDS words, minimum hit rate).
WINDOW_WORDS = 100
POOLED_VOTER_THRESHOLDS = {
    "several_hits": (2, 0.0),
    "many_hits": (4, 0.0),
    "dense_hits": (1, 0.005),
}

_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_NON_ASCII_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…"


class TokenizedBatch:
    """The lowercased words of a batch, each with its text index (``owner``) and vocabulary index (``ids``)."""

    def __init__(self, texts: pa.Array):
        normalized = pa.array(
            [
                text.lower().encode().translate(_ASCII_SEPARATOR_TABLE)
                for text in strings(texts)
            ],
            pa.binary(),
        )
        tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
        dict_encoded = tokens.flatten().dictionary_encode()
        self.vocabulary = pc.utf8_trim(dict_encoded.dictionary, _NON_ASCII_PUNCTUATION)
        is_word = (pc.binary_length(self.vocabulary).to_numpy() > 0)[
            dict_encoded.indices.to_numpy()
        ]
        self.ids = dict_encoded.indices.to_numpy()[is_word]
        self.owner = tokens.value_parent_indices().to_numpy()[is_word]
        self.counts = np.bincount(self.owner, minlength=len(texts))

    def term_of(self, terms: Sequence[str]) -> np.ndarray:
        """Return the index of the most specific matching term for each vocabulary entry, or -1 if none."""
        term_indices = np.full(len(self.vocabulary), -1)
        for stem_length in [
            *sorted({len(term) - 1 for term in terms if term.endswith(STEM_WILDCARD)}),
            None,
        ]:
            if stem_length is None:
                prefixes, search_terms = self.vocabulary, terms
            else:
                prefixes = pc.utf8_slice_codeunits(self.vocabulary, 0, stem_length)
                search_terms = [
                    term[:stem_length] if term[stem_length:] == STEM_WILDCARD else None
                    for term in terms
                ]
            match_indices = (
                pc.index_in(prefixes, pa.array(search_terms, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            term_indices = np.where(match_indices < 0, term_indices, match_indices)
        return term_indices

    def intensity(self, is_hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's peak hits in a sliding window and its overall hit rate, given a vocabulary mask."""
        hit_positions = np.flatnonzero(is_hit[self.ids])
        text_indices = self.owner[hit_positions]
        peak_hits = np.zeros(len(self.counts), np.int64)
        padded_positions = hit_positions + text_indices * WINDOW_WORDS
        np.maximum.at(
            peak_hits,
            text_indices,
            np.searchsorted(padded_positions, padded_positions + WINDOW_WORDS)
            - np.arange(len(hit_positions)),
        )
        return peak_hits, np.bincount(
            text_indices, minlength=len(self.counts)
        ) / self.counts.clip(min=1)


def match_patterns(texts: pa.Array, patterns: Sequence[str]) -> list[np.ndarray]:
    """Return a boolean mask of the matching texts for each pattern."""
    return [
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        for pattern in patterns
    ]


@dataclass(frozen=True)
class Voters:
    """Named lexicons and patterns. Each votes 1 if it matches anywhere in a text, and 0 otherwise."""

    lexicons: dict[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: dict[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        """The voter names, in the column order of the vote matrix."""
        return [*self.lexicons, *POOLED_VOTER_THRESHOLDS, *self.patterns]

    def vote(self, texts: pa.Array, tokens: TokenizedBatch) -> np.ndarray:
        """Return a binary vote matrix with one row per text and one column per voter."""
        hit_masks = [tokens.term_of(terms) >= 0 for terms in self.lexicons.values()]
        peak_hits, hit_rate = tokens.intensity(
            sum(hit_masks, np.zeros(len(tokens.vocabulary))) > 0
        )
        votes = [
            np.bincount(tokens.owner[is_hit[tokens.ids]], minlength=len(texts)) > 0
            for is_hit in hit_masks
        ]
        votes += [
            (peak_hits >= min_hits) & (hit_rate >= min_rate)
            for min_hits, min_rate in POOLED_VOTER_THRESHOLDS.values()
        ]
        return np.column_stack(
            votes + match_patterns(texts, list(self.patterns.values()))
        ).astype(np.int64)
