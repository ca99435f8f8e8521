"""Text quality signals as Spark expressions. Words are split on ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweir.llm.corpus import let

WINDOW_WORDS = 8


def text_signals(text: Column) -> Column:
    """Return a struct of counts over the full text, which must not be null. Characters are counted as code points.

    - `n_words`, `n_distinct_words`, `n_letterless_words`, `n_short_words` (one to three letters): word counts.
    - `n_echoes`: words identical to the previous word.
    - `word_chars`: characters in words, including `n_symbols` (`#*$%&|<>`), `n_non_letters` and `n_capitals`.
    - `n_lines`: non-blank lines, of which `n_dup_lines` duplicate an earlier line and `n_closed_lines` end
      in terminal punctuation.
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def count_chars(char_class: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"{char_class}+"), 0), "")
        )

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeat_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_echoes": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_letterless_words": count_matches(r"(?:^|\s)[^\s\p{L}]++(?!\S)"),
            "n_short_words": count_matches(r"(?:^|\s)\p{L}{1,3}+(?!\S)"),
            "n_non_letters": count_chars(r"[^\p{L}\s\p{M}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_closed_lines": count_matches(
                r"""[.!?…。！？؟।]["'”’»)]?[^\S\n]*+(?:\n|\z)"""
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in signals.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    return let(
        F.array(words, non_blank_lines), lambda parts: build_signals(parts[0], parts[1])
    )


def _repeat_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Skips the sort in the common case where all n-gram hashes are distinct."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    ngram_hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda word_hashes: F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, WINDOW_WORDS))
        ),
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def matches_adjacent(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, i - 1)["words"], F.get(ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, matches_adjacent)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(ngram_hashes)) == F.size(starts), 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_ngram)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )
