"""Language identification with support for mixed-language texts.

A word's script restricts the candidates to languages that used that script in training. Each
candidate scores the word by its character n-grams. Viterbi decoding then finds the best label
sequence, penalizing each language switch so that a single outlier word does not start a new span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions import quoted
from loadbay.llm.corpus import LazyBroadcast, settle, get_unused_column_name
from loadbay.llm.words import (
    Words,
    to_list_array,
    group_sums,
    map_text_blocks,
    pair_hashes,
    group_offsets,
    iter_text_blocks,
)

UNDETERMINED = "und"
# Inclusive code point ranges of each script's main Unicode blocks. Letters outside these ranges
# are grouped into one additional script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}

_N_SCRIPTS = len(SCRIPT_RANGES) + 1
_GRAM_BITS = 16
_N_GRAMS = 1 << _GRAM_BITS
# The broadcast model takes 256 KB per language.
_MAX_LANGUAGES = 512
# A language uses a script if at least this fraction of its letters belong to that script.
_SCRIPT_SHARE = 0.01
# Maximum per-word penalty for a candidate language (in nats), and the score for non-candidates.
_MOST_EVIDENCE, _RULED_OUT = 6.0, -1e6


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained language profiles, with matrix columns in the same order as ``languages``.

    Attributes:
        languages: Language labels, in descending order of training letter count.
        log_probabilities: Log probability of each hashed n-gram in each language.
        uses_script: Whether the language is a candidate for words of each script.
    """

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def identify(self, docs: DataFrame, switch_penalty: float = 10.0) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``lang_spans``, using only the ``text`` column.

        Each span has ``lang``, ``start`` and ``end`` (zero-based word positions, end exclusive).
        ``lang_pred`` is the most frequent language among words that contain a letter. ``score`` is
        the fraction of those words assigned to it, times the model's confidence in that assignment.
        Ties and texts in unseen scripts resolve to the language with the most training letters.

        All rows are preserved, including duplicates. Null texts and texts without letters get
        ``und``, score 0 and no spans, as does every text if the model has no languages.
        """
        broadcast_profiles = LazyBroadcast(docs.sparkSession, self)
        fields = {
            "lang_pred": "string",
            "score": "double",
            "lang_spans": "array<struct<lang string, start long, end long>>",
        }
        prediction = map_text_blocks(
            lambda texts: broadcast_profiles.get().label(texts, switch_penalty),
            ", ".join(f"{name} {data_type}" for name, data_type in fields.items()),
            block_bytes=(16 << 20) // max(len(self.languages), 4),
        )
        temp_col = get_unused_column_name(docs, "labelled")
        output_cols = {field: F.col(temp_col)[field] for field in fields}
        return (
            docs.withColumn(temp_col, prediction)
            .withColumns(output_cols)
            .drop(temp_col)
        )

    def label(self, texts: pa.Array, switch_penalty: float) -> dict:
        """Compute the output columns of ``identify`` for a block of texts."""
        words = Words(texts)
        unique_words, ids = words.encode()
        scores, has_letter = self._word_scores(unique_words)
        positions = np.flatnonzero(has_letter[ids])
        scores = scores[ids[positions]]
        lengths = group_sums(has_letter[ids], words.counts)
        text_idx, span_start, span_len, lang_idx = decode_viterbi_spans(
            scores, lengths, switch_penalty
        )

        votes = np.zeros((len(texts), scores.shape[1]))
        np.add.at(votes, (text_idx, lang_idx), span_len)
        top_lang = votes.argmax(axis=1)
        row_idx = np.arange(len(texts))
        log_scores = np.zeros_like(votes)
        is_top_lang = lang_idx == top_lang[text_idx]
        np.add.at(
            log_scores, text_idx[is_top_lang], group_sums(scores, span_len)[is_top_lang]
        )
        odds = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        vote_share = votes[row_idx, top_lang] / np.maximum(lengths, 1)

        labels = pa.array([*self.languages, UNDETERMINED], texts.type)
        spans = {
            "lang": labels.take(lang_idx),
            "start": positions[span_start] - words.starts[text_idx],
            "end": positions[span_start + span_len - 1] + 1 - words.starts[text_idx],
        }
        n_spans = np.bincount(text_idx, minlength=len(texts))
        return {
            "lang_pred": labels.take(
                np.where(lengths > 0, top_lang, len(self.languages))
            ),
            "score": vote_share * odds[row_idx, top_lang] / odds.sum(axis=1),
            "lang_spans": to_list_array(
                pa.record_batch(spans).to_struct_array(), n_spans
            ),
        }

    def _word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language word scores (0 for the best) and a mask of scorable words."""
        if not self.languages:
            return np.zeros((len(words), 1), np.float32), np.zeros(len(words), bool)
        n_letters, scripts, ngrams = _extract_letter_features(words)
        scores = group_sums(
            sum(self.log_probabilities[ngram] for ngram in ngrams), n_letters
        )
        is_candidate = group_sums(self.uses_script[scripts], n_letters) > 0
        scores = np.where(is_candidate, scores / len(ngrams), -np.inf)
        has_candidate = is_candidate.any(axis=1)
        scores[~has_candidate], is_candidate[~has_candidate] = 0, True
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -_MOST_EVIDENCE)
        return np.where(is_candidate, scores, _RULED_OUT), n_letters > 0


def train_language_profiles(docs: DataFrame, label: str = "lang") -> LanguageProfiles:
    """Train language profiles from the script and character n-gram counts of labelled ``text``.

    Rows with a null label or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled = docs.select(
        F.col(quoted(label)).cast("string"), F.col("text").cast("string")
    )
    labelled = labelled.toDF("lang", "text").dropna()
    counts = labelled.mapInArrow(_count_features, "lang string, feature long, n long")
    counts = counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    by_lang = counts.groupBy("lang").agg(
        F.collect_list(F.struct("feature", "n")).alias("counts")
    )
    by_lang = settle(by_lang.select("lang", "counts.feature", "counts.n"))
    if (n_langs := by_lang.count()) > _MAX_LANGUAGES:
        raise ValueError(
            f"{label} has {n_langs} values; a model holds {_MAX_LANGUAGES} languages"
        )

    vectors = {
        language: np.bincount(features, weights, _N_GRAMS + _N_SCRIPTS).astype(
            np.float32
        )
        for language, features, weights in by_lang.toLocalIterator()
    }
    languages = sorted(
        vectors, key=lambda lang: (-vectors[lang][_N_GRAMS:].sum(), lang)
    )
    matrix = (
        np.array([vectors[lang] for lang in languages])
        .reshape(-1, _N_GRAMS + _N_SCRIPTS)
        .T
    )
    ngram_counts = matrix[:_N_GRAMS]
    script_counts = matrix[_N_GRAMS:]
    # Use one smoothing floor so that low-resource languages have no advantage on unseen n-grams.
    probabilities = 0.99 * ngram_counts / ngram_counts.sum(axis=0) + 0.01 / _N_GRAMS
    return LanguageProfiles(
        languages,
        np.ascontiguousarray(np.log(probabilities), np.float32),
        np.ascontiguousarray(
            script_counts >= _SCRIPT_SHARE * script_counts.sum(axis=0)
        ),
    )


def decode_viterbi_spans(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Viterbi decoding on the concatenated word scores of multiple texts.

    Each step is vectorized across texts. Returns an array with one column per span, in order, and
    four rows: text index, first word index, word count and language index.
    """
    starts = group_offsets(lengths)
    longest_first = np.argsort(-lengths)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    # Best path score for each (word, language), relative to the best overall path to that word.
    path_scores = np.empty_like(scores)
    previous = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    word_idx = starts[longest_first] - 1
    for n_active in active_counts.tolist():
        word_idx = word_idx[:n_active] + 1
        previous = np.maximum(previous[:n_active], -penalty) + scores.take(
            word_idx, axis=0
        )
        previous -= np.maximum.reduce(previous, axis=1, keepdims=True)
        path_scores[word_idx] = previous

    # Backtrack, keeping each language until it trails the best path by more than the penalty.
    switch_idx = np.where(
        path_scores < -penalty, np.arange(len(scores), dtype=np.int32)[:, None], -1
    )
    last_switch_idx = np.maximum.accumulate(switch_idx)
    text_idx = np.flatnonzero(lengths)
    last_word = (starts + lengths - 1)[text_idx]
    spans = [np.empty((4, 0), np.int64)]
    while len(text_idx):
        lang_idx = path_scores[last_word].argmax(axis=1)
        first_word = np.maximum(
            last_switch_idx[last_word, lang_idx] + 1, starts[text_idx]
        )
        spans.append(
            np.array([text_idx, first_word, last_word - first_word + 1, lang_idx])
        )
        has_more = first_word > starts[text_idx]
        text_idx = text_idx[has_more]
        last_word = first_word[has_more] - 1
    all_spans = np.concatenate(spans, axis=1)
    return all_spans[:, np.argsort(all_spans[1])]


def _extract_letter_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the letter count per word, and the script and three hashed n-grams per letter."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    joined = b" ".join([b"", *word_bytes, b""]).decode(errors="replace").lower()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    letter_idx = np.flatnonzero(is_letter)
    n_letters = np.diff(
        np.searchsorted(letter_idx, np.flatnonzero(code_points == ord(" ")))
    )

    script_lookup = np.zeros(code_points.max() + 1, np.int8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for low, high in blocks:
            script_lookup[low : high + 1] = script_id
    letters = code_points * is_letter
    hashes = np.ones(len(letter_idx), np.uint64)
    ngrams = []
    for offset in (0, -1, 1):
        hashes = pair_hashes(hashes, letters[letter_idx + offset])
        ngrams.append((hashes >> np.uint64(64 - _GRAM_BITS)).astype(np.int32))
    return n_letters, script_lookup[code_points[letter_idx]], ngrams


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_N_GRAMS + _N_SCRIPTS))
    for block in iter_text_blocks(batches, 4 << 20):
        for lang in pc.unique(block["lang"]):
            unique_words, ids = Words(
                block["text"].filter(pc.equal(block["lang"], lang))
            ).encode()
            n_letters, scripts, ngrams = _extract_letter_features(unique_words)
            weights = np.repeat(np.bincount(ids), n_letters).astype(float)
            totals[lang][_N_GRAMS:] += np.bincount(scripts, weights, _N_SCRIPTS)
            for ngram in ngrams:
                totals[lang][:_N_GRAMS] += np.bincount(ngram, weights, _N_GRAMS)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        labels = pa.repeat(lang, len(seen))
        yield pa.record_batch(
            {"lang": labels, "feature": seen, "n": counts[seen].astype(np.int64)}
        )
