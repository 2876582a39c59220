"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from collections.abc import Callable
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.batches import to_list_array

# Cache size limit, which bounds worker memory. Words that do not fit are re-encoded when they recur.
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 200
# Matches a Latin letter followed by a punctuation mark.
MARKED = '([A-Za-zÀ-ÖØ-öø-ÿ])([!"#$%&()*+,./:;=?@-])'
# Word-level encoding is enabled only if it matches direct encoding on all of these samples.
PROBES = (
    " Two  words,\tthen a line.\r\nIt's over... isn't it?! ",
    "Größe: 3.14; x.y a'll b 're été ΟΔΟΣ. 漢字 (ok)",
    "\n\n",
)


class Encoder:
    """Encode full texts without adding special tokens. Nulls are treated as empty strings.

    If the tokenizer folds case, drops whitespace and uses an end-of-word suffix, a text's ids are
    the concatenation of its words' ids. Each distinct word is then tokenized once per worker and
    cached, which is several times faster. Other tokenizers encode the texts directly.
    """

    def __init__(self, tokenizer_file: str | Path) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        texts = texts.cast(pa.string()).fill_null("")
        return self._by_words(texts) if self.works_by_words else self._directly(texts)

    @cached_property
    def works_by_words(self) -> bool:
        probes = pa.array(PROBES)
        return bool(self._ends_word.any()) and self._by_words(probes) == self._directly(
            probes
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            mask[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        return mask

    def _directly(self, texts: pa.Array) -> pa.Array:
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts.to_pylist(), 64)
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encoded)],
            pa.list_(pa.int32()),
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        return _encode_and_concat(pc.ascii_split_whitespace(texts), self._by_pieces)

    def _by_pieces(self, words: pa.Array) -> pa.Array:
        """Encode words after splitting off punctuation and lowercasing, to reduce cache entries."""
        pieces = pc.ascii_split_whitespace(
            pc.replace_substring_regex(words, MARKED, r"\1 \2")
        )
        flat_pieces = pieces.flatten()
        lowercased = pc.if_else(
            pc.utf8_is_alpha(flat_pieces), pc.ascii_lower(flat_pieces), flat_pieces
        )
        return _encode_and_concat(
            to_list_array(lowercased, pieces.offsets), self._recall
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.utf8_is_alpha(words.take(misses)).to_numpy(zero_copy_only=False)
        alpha_words = words.take(misses[is_alpha])
        other_words = words.take(misses[~is_alpha])
        cache_indices[np.append(misses[is_alpha], misses[~is_alpha])] = len(
            self._words
        ) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, self._in_runs(alpha_words), self._directly(other_words)]
        )
        self._words = pa.concat_arrays([self._words, alpha_words, other_words])[
            :REMEMBERED_WORDS
        ]
        self._ids = ids[:REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _in_runs(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words in batches, splitting the ids at end-of-word tokens."""
        batches = to_list_array(
            words, np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        )
        ids = self._directly(pc.binary_join(batches, " ")).values
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(word_ends) != len(words):
            return self._directly(words)
        return to_list_array(ids, np.append(0, word_ends))


def _encode_and_concat(
    parts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Concatenate the token ids of each list of parts, encoding each distinct part only once."""
    dict_encoded = parts.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return to_list_array(ids.values, ids.offsets.take(parts.offsets))
