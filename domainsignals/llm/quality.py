"""Quality rules for documents: one table of thresholds, one projection.

``RULES`` names a ratio and the range a good document keeps it in. All ratios come from
built-in expressions over the whole text, evaluated in a single projection without user
functions and without a shuffle, so a document costs the same wherever it lies and however
many documents its source has.

The stop-word rule holds for documents whose language has a list; others, and those of unknown language,
are judged by the remaining rules.

A null or empty text has no words and is rejected. Repeated documents get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsignals.llm.text import let, words

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

# Common function words of these languages.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the of and to in is that it for was on are with as be at by this from have "
    "le la les de des du et un une que qui est pour dans au aux par sur en "
    "der die das und ist nicht mit von den dem ein eine zu auf für im sich "
    "el los las del y por con una no se es para lo su al"
).split()

# Ratio, smallest and largest value of a good document (None: no bound).
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_length", 2.5, 14.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.05, None),
    ("capitals_share", None, 0.5),
    ("repeated_line_share", None, 0.6),
    ("ellipsis_line_share", None, 0.3),
    ("bullet_line_share", None, 0.9),
)


def _repeated_words(w: Column) -> Column:
    """Words covered by a 3-word window that occurs at least twice, first time included."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(w) - 2),
                         lambda i: F.xxhash64(F.element_at(w, i), F.element_at(w, i + 1), F.element_at(w, i + 2)))

    def covered(h: Column) -> Column:
        # Equal windows are neighbours once sorted, so the work is n log n for any text.
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        positions = let(ordered, lambda s: F.transform(
            F.filter(s, lambda e, j: F.coalesce(e["h"] == F.get(s, j - 1)["h"], F.lit(False))
                     | F.coalesce(e["h"] == F.get(s, j + 1)["h"], F.lit(False))),
            lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2)))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), F.size(F.array_distinct(F.flatten(positions)))).otherwise(0)

    return F.when(F.size(w) < 3, 0).otherwise(let(hashes, covered))


def measures(text: Column, lang: Column) -> Column:
    """Counts and ratios of a whole text as one struct; ``stop_word_share`` is null if ``lang`` has no list."""
    listed = F.lower(F.substring(lang, 1, 2)).isin(*STOP_WORD_LANGUAGES)
    text = F.coalesce(text, F.lit(""))
    count = lambda found: F.size(found).cast("bigint")
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stripped = F.translate(text, " \t\n\x0b\f\r", "")

    def of_words(w: Column) -> Column:
        return F.struct(
            count(w).alias("n_words"),
            count(F.filter(w, lambda x: F.lower(F.rtrim(x, F.lit(".,;:!?"))).isin(STOP_WORDS))).alias("stop_words"),
            _repeated_words(w).cast("bigint").alias("n_repeat_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(
            count(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            count(F.filter(x, lambda v: v.rlike(r"(\.\.\.|…)\s*$"))).alias("ellipsis_lines"),
            count(F.filter(x, lambda v: v.rlike(r"^\s*[-*•‣●▪]\s"))).alias("bullet_lines"))

    characters = F.struct(
        F.length(stripped).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("capitals"),
        F.length(F.regexp_replace(text, r"[^\p{L}]+", "")).alias("letters"))

    def together(m: Column) -> Column:
        w, x, c = m["w"], m["x"], m["c"]
        return F.struct(
            w["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
            x["n_dup_lines"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
            share(c["word_chars"], w["n_words"]).alias("mean_word_length"),
            share(c["n_symbols"], w["n_words"]).alias("symbols_per_word"),
            F.when(listed, share(w["stop_words"], w["n_words"])).alias("stop_word_share"),
            share(c["capitals"], c["letters"]).alias("capitals_share"),
            share(x["n_dup_lines"], x["n_lines"]).alias("repeated_line_share"),
            share(x["ellipsis_lines"], x["n_lines"]).alias("ellipsis_line_share"),
            share(x["bullet_lines"], x["n_lines"]).alias("bullet_line_share"))

    return let(F.struct(let(words(text), of_words).alias("w"), let(lines, of_lines).alias("x"), characters.alias("c")),
               together)


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of passages that the text itself repeats."""
    return (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED_SHARE * m["n_words"])


def broken_rules(m: Column, rules=RULES) -> Column:
    """Names of the rules that a document breaks."""
    checks = []
    for name, low, high in rules:
        outside = F.lit(False)
        if low is not None:
            outside = outside | (m[name] < low)
        if high is not None:
            outside = outside | (m[name] > high)
        checks.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*checks))


def _language(documents: DataFrame, lang_col: str) -> Column:
    return (F.col(lang_col) if lang_col in documents.columns else F.lit(None)).cast("string")


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules=RULES, lang_col: str = "lang") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the rules it breaks."""
    m = F.col("m")
    found = documents.select(F.col(id_col).alias(id_col), measures(F.col(text_col), _language(documents, lang_col)).alias("m"))
    return found.select(
        id_col, "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        base_failed(m).alias("base_failed"),
        (~base_failed(m) & (F.size(broken_rules(m, rules)) == 0)).alias("kept"),
        broken_rules(m, rules).alias("broken_rules"))


def keep_good(documents: DataFrame, text_col: str = "text", rules=RULES, lang_col: str = "lang") -> DataFrame:
    """The documents that pass, with all their columns."""
    good = let(measures(F.col(text_col), _language(documents, lang_col)), lambda m: ~base_failed(m) & (F.size(broken_rules(m, rules)) == 0))
    return documents.where(good)
