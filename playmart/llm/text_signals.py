"""The counts that quality rules look at, from built-in functions and without a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import evaluate_once, split_words

NGRAM_SIZE = 5

# In Java patterns, \s is exactly the ASCII white space that separates words.
_NOT_LOWER_CASE = r"[^a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]++"
_LETTERLESS_WORD = r"(?<!\S)[^\s\p{L}]++(?!\S)"
_TRAILING_PUNCTUATION = r"[^a-z\s\p{L}\p{M}\p{N}](?!\S)"
_SENTENCE_END = r"""[.!?"')”»。]\s*$"""


def with_signals(texts: DataFrame) -> DataFrame:
    """The rows with their non-null ``text`` replaced by counts, in time near linear in its length.

    Lines count only if they hold a word. A marked word ends in neither a letter nor a digit, and a
    doubled one equals the word before it.
    """
    text, words, lines, rest = map(F.col, ("text", "words", "lines", "rest"))
    parts = {
        "words": split_words(text),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        # A twentieth of ordinary prose, so the patterns that search it cost little.
        "rest": F.array_join(F.regexp_extract_all(text, F.lit(_NOT_LOWER_CASE), 0), ""),
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(rest, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": evaluate_once(
            _ngram_hashes(words), _count_words_in_repeated_ngrams
        ),
        "n_lines": F.size(lines),
        "n_unfinished_lines": F.size(
            F.filter(lines, lambda line: ~line.rlike(_SENTENCE_END))
        ),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, at: word == F.get(words, at - 1))
        ),
        "n_letterless_words": F.regexp_count(text, F.lit(_LETTERLESS_WORD)),
        "n_marked_words": F.regexp_count(text, F.lit(_TRAILING_PUNCTUATION)),
        "n_non_letters": F.regexp_count(rest, F.lit(r"\P{L}")),
        "n_capitals": F.regexp_count(rest, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(rest, F.lit(r"\p{Nd}")),
        "n_exclamations": F.regexp_count(rest, F.lit("!")),
    }
    # A generator is a barrier to the optimizer, which could else split a text once per word.
    split = F.inline(
        F.array(F.struct(*(part.alias(name) for name, part in parts.items())))
    )
    return texts.select("*", split).select(
        *texts.drop("text").columns,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _ngram_hashes(words: Column) -> Column:
    """A hash of each run of words, mixed from theirs. Two different runs share one in 2^60."""

    def mixed(hashes: Column) -> Column:
        def phrase(at: Column) -> Column:
            parts = (F.shiftleft(F.get(hashes, at + n), n) for n in range(NGRAM_SIZE))
            return reduce(lambda left, right: left.bitwiseXOR(right), parts)

        return F.transform(F.sequence(F.lit(0), F.size(hashes) - NGRAM_SIZE), phrase)

    phrases = evaluate_once(F.transform(words, lambda word: F.xxhash64(word)), mixed)
    return F.when(F.size(words) > NGRAM_SIZE, phrases).otherwise(F.array())


def _count_words_in_repeated_ngrams(phrases: Column) -> Column:
    """Sorting brings equal phrases together; most texts have none and skip that."""

    def repeated_starts(ranked: Column) -> Column:
        def equals_neighbour(item: Column, at: Column) -> Column:
            return item.phrase.isin(
                F.get(ranked, at - 1).phrase, F.get(ranked, at + 1).phrase
            )

        return F.sort_array(F.filter(ranked, equals_neighbour).start)

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, at: F.least(start - F.get(starts, at - 1), F.lit(NGRAM_SIZE)),
        )
        return F.aggregate(added, F.lit(0), lambda total, words: total + words)

    def placed(phrase: Column, at: Column) -> Column:
        return F.struct(phrase.alias("phrase"), at.alias("start"))

    starts = evaluate_once(F.sort_array(F.transform(phrases, placed)), repeated_starts)
    has_repeats = F.size(F.array_distinct(phrases)) < F.size(phrases)
    return F.when(has_repeats, evaluate_once(starts, covered)).otherwise(0)
