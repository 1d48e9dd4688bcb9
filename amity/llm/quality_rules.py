"""Rules that clean documents line by line, then judge what is left.

Every line is held against rules on punctuation, navigation and boilerplate.
Lines that fail go; a document that loses too much of its text with them is
rejected, as is one that is too short or mostly repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.text import NOT_SPACE, SPACE, words

SYMBOLS = r"[#*$%&|<>]"
# Phrases of notices that sites repeat under their texts, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "use of cookies",
    "enable javascript",
    "privacy policy",
    "terms of use",
    "terms of service",
    "sign up for our newsletter",
    "subscribe to our newsletter",
    "click here to",
    "lorem ipsum",
)
# A notice with more words than this is taken for prose that mentions one.
BOILERPLATE_WORDS = 25
# Separators between the links of a navigation line.
LINK_SEPARATORS = r"(?:^|[\x20\t])[|»›•·>/](?=[\x20\t]|$)"
# Words that end in doubled or odd punctuation, as in shouting and markup debris.
ODD_ENDINGS = r"(?:[!?]{2}|[#*$%&|<>]{2})(?=[\x20\x09-\x0D]|$)"
# Share of a line's words that may be separators or end oddly.
ODD_SHARE = 0.2
# Share of its text that a document must keep, and its fewest words.
KEPT_SHARE = 0.5
LEAST_WORDS = 50
# Share of a document's words that may stand in repeated three-word windows.
REPEATED_SHARE = 0.5

# A window's place takes 30 bits beside its hash: a string has under 2^31 bytes.
_PLACE_BITS = 30


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, odd punctuation or boilerplate.  Blank lines pass."""
    n_words = F.regexp_count(line, F.lit(NOT_SPACE + "+"))
    odd = F.regexp_count(line, F.lit(ODD_ENDINGS)) + F.regexp_count(line, F.lit(LINK_SEPARATORS))
    notice = F.lower(line).rlike("|".join(BOILERPLATE)) & (n_words <= BOILERPLATE_WORDS)
    return (line.rlike(SYMBOLS + r"|[!?]{2}|[»›•·/]") & (odd > ODD_SHARE * n_words)) | notice


def _repeated_windows(word_list: Column) -> Column:
    """Hash and place of every three-word window, packed into sorted integers."""
    starts = F.slice(word_list, 1, F.greatest(F.size(word_list) - 2, F.lit(0)))
    return F.sort_array(
        F.transform(
            starts,
            lambda w, i: F.shiftleft(F.xxhash64(w, F.get(word_list, i + 1), F.get(word_list, i + 2)), _PLACE_BITS)
            .bitwiseOR(i.cast("bigint")),
        )
    )


def with_rule_columns(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with what the rules found in each text.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside three-word windows that occur twice or
    more), ``base_failed`` (too short or too repetitive), ``clean_text`` (the
    lines that pass) and ``kept``.  Null and empty texts have zeros, an empty
    ``clean_text`` and are not kept.  Each row is judged by itself, so repeated
    rows agree; input columns of these names are replaced.
    """
    found = (
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "clean_text", "kept"),
    )
    whole = F.coalesce(F.col(text), F.lit(""))
    place = (1 << _PLACE_BITS) - 1

    def same_hash(a: Column, b: Column) -> Column:
        return F.coalesce(F.shiftright(a, _PLACE_BITS) == F.shiftright(b, _PLACE_BITS), F.lit(False))

    # Windows whose hash has a twin; then those whose words are the same too.
    twins = F.filter(
        F.col("_windows"),
        lambda x, i: same_hash(x, F.get(F.col("_windows"), i + 1))
        | same_hash(x, F.get(F.col("_windows"), F.when(i > 0, i - 1))),
    )
    windows = F.sort_array(
        F.transform(
            F.col("_twins"),
            lambda x: F.struct(
                F.concat_ws(" ", F.slice(F.col("_words"), x.bitwiseAND(F.lit(place)).cast("int") + 1, 3)).alias("words"),
                x.bitwiseAND(F.lit(place)).cast("int").alias("place"),
            ),
        )
    )
    repeated = F.filter(
        F.col("_twins"),
        lambda x, i: F.coalesce(F.get(F.col("_twins"), i + 1)["words"] == x["words"], F.lit(False))
        | F.coalesce(F.get(F.col("_twins"), F.when(i > 0, i - 1))["words"] == x["words"], F.lit(False)),
    )
    places = F.sort_array(F.transform(repeated, lambda x: x["place"]))
    covered = F.aggregate(
        F.transform(
            F.col("_places"),
            lambda p, i: F.least(F.lit(3), F.coalesce(F.get(F.col("_places"), i + 1) - p, F.lit(3))).cast("bigint"),
        ),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    with_words = F.filter(F.col("_lines"), lambda line: line.rlike(NOT_SPACE))
    clean = F.filter(F.col("_lines"), lambda line: ~line_fails(line))
    judged = (
        documents.withColumn("_words", words(F.col(text)))
        .withColumn("_lines", F.split(whole, "\n", -1))
        .withColumn("_windows", _repeated_windows(F.col("_words")))
        .withColumn("_twins", twins)
        .withColumn("_twins", windows)
        .withColumn("_places", places)
        .withColumn("clean_text", F.array_join(clean, "\n"))
        .withColumn("n_words", F.size("_words").cast("bigint"))
        .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("bigint"))
        .withColumn("n_symbols", F.regexp_count(whole, F.lit(SYMBOLS)).cast("bigint"))
        .withColumn("n_dup_lines", (F.size(with_words) - F.size(F.array_distinct(with_words))).cast("bigint"))
        .withColumn("n_repeat_words", covered)
        .withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > REPEATED_SHARE * F.col("n_words")),
        )
        .withColumn("_left", F.char_length(F.regexp_replace("clean_text", SPACE + "+", "")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("_left") >= KEPT_SHARE * F.col("word_chars")))
    )
    # Generating the row anew keeps a later filter on these columns above them;
    # pushed down, it would work out the word list again for every word.
    given = [F.col(c) for c in documents.columns if c not in found]
    return judged.select(*given, F.inline(F.array(F.struct(*found))))


def keep_clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, without the lines that fail.

    Columns stay as they are; ``text``, and ``n_chars`` where there is one, are
    those of the cleaned text.
    """
    # Given columns are set aside, as some may have the name of a rule's column.
    whole = documents.select(F.struct("*").alias("_given"), F.col("text").alias("_text"))
    kept = with_rule_columns(whole, "_text").where("kept")
    columns = [F.col("clean_text").alias(c) if c == "text" else F.col(f"_given.`{c}`") for c in documents.columns]
    out = kept.select(*columns)
    return out.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in out.columns else out
