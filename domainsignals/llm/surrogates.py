"""Replaces personal data by made-up stand-ins of the same kind.

Found: e-mail addresses, phone, card and social-security numbers, IPv4 addresses, secret tokens,
and names after a title. An entity is the same however it is written (case, spaces, brackets),
and gets the same stand-in everywhere, derived from a secret key:

* digits become digits and letters become letters of the same case and script, in the same
  layout; an IPv4 address becomes one from the reserved block 240.0.0.0/4, an e-mail address
  ends in a reserved domain, a card number keeps its length and grouping;
* a name keeps its script, its number of parts and the gender that its title tells.

Stand-ins are checked against one another and against all real entities, over the whole
corpus. Where two entities collide, all but the first draw again until every one is distinct.
Texts without entities are returned untouched; a null text stays null. Everything is built-in
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsignals.llm.text import let
from domainsignals.session import written

# Titles that tell a gender, in English, German, French and Spanish and, for other scripts, Russian and Greek.
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "госпожа", "Госпожа", "κυρία", "Κυρία")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин", "Господин", "κύριος", "Κύριος")

# Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): ("Anna", "Clara", "Elena", "Eva", "Julia", "Laura", "Lena", "Maria", "Nora", "Sara"),
    ("latin", "m"): ("Adam", "Daniel", "David", "Felix", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Simon"),
    ("cyrillic", "f"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"),
    ("cyrillic", "m"): ("Антон", "Борис", "Денис", "Иван", "Максим", "Олег", "Павел", "Роман"),
    ("greek", "f"): ("Άννα", "Ελένη", "Ειρήνη", "Κατερίνα", "Μαρία", "Σοφία"),
    ("greek", "m"): ("Ανδρέας", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Πέτρος"),
}
# Letters that stand-ins are made of, for the letters that the pattern matches.
ALPHABETS = (
    (r"\d", "0123456789"),
    (r"[\p{Lu}&&\p{IsCyrillic}]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"), (r"\p{IsCyrillic}", "абвгдежзиклмнопрстуфхцчшэюя"),
    (r"[\p{Lu}&&\p{IsGreek}]", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"), (r"\p{IsGreek}", "αβγδεζηθικλμνξοπρστυφχψω"),
    (r"\p{Lu}", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
)

_FEMALE, _MALE = "|".join(FEMALE_TITLES), "|".join(MALE_TITLES)
_TITLE = rf"(?:{_FEMALE}|{_MALE})\.? "
# Kind and pattern; the first that matches at a place wins. None starts inside a word.
PATTERNS = (
    ("email", r"[\p{L}\p{N}._%+\-]++@[\p{L}\p{N}\-]++(?:\.[\p{L}\p{N}\-]++)+"),
    ("secret", r"(?:[0-9a-fA-F]{32,128}|AKIA[0-9A-Z]{16}|gh[opsur]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z\-_]{20,})(?![\p{L}\p{N}])"),
    ("ip", r"(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"),
    ("ssn", r"(?<!-)\d{3}-\d{2}-\d{4}(?![\d\-])"),
    ("card", r"(?<![.\-])(?:\d{4}[ \-]?){3}\d{1,7}(?![\d\-])"),
    ("phone", r"(?:\+\d{1,3}[ .\-]?)?\(\d{2,4}\)[ .\-]?\d{3,4}[ .\-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .\-]?\d{2,4}){2,5}(?!\d)"
              r"|(?<![.\-])\d{3}[.\-]\d{3}[.\-]\d{4}(?![\d\-])"),
    ("name", _TITLE + r"\p{Lu}[\p{L}'\-]++(?: \p{Lu}[\p{L}'\-]++)?"),
)
ANY = r"(?<![\p{L}\p{N}])(?:" + "|".join(p for _, p in PATTERNS) + ")"


def _kind(mention: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed([p for p in PATTERNS if p[0] != "name"]):
        kind = F.when(mention.rlike(rf"\A(?:{pattern})\z"), name).otherwise(kind)
    return kind


def _entity(kind: Column, mention: Column) -> Column:
    """What all ways to write an entity have in common."""
    return (F.when(kind.isin("card", "phone", "ssn"), F.regexp_replace(mention, r"\D", ""))
            .when(kind == "name", F.lower(F.regexp_replace(mention, rf"\A{_TITLE}", "")))
            .when(kind == "email", F.lower(mention)).otherwise(mention))


def _number(seed: Column, at: Column | int) -> Column:
    """A keyed number for a place in a stand-in."""
    return F.pmod(F.xxhash64(seed, F.lit(at) if isinstance(at, int) else at), F.lit(1 << 40))


def _pick(pool: tuple[str, ...] | str, number: Column) -> Column:
    return F.get(F.array(*map(F.lit, pool)), F.pmod(number, F.lit(len(pool))).cast("int"))


def _reshaped(value: Column, seed: Column) -> Column:
    """Every letter and digit replaced by one of its own class."""
    def one(char: Column, at: Column) -> Column:
        out = char
        for pattern, pool in reversed(ALPHABETS):
            out = F.when(char.rlike(pattern), F.substr(F.lit(pool), F.pmod(_number(seed, at), F.lit(len(pool))).cast("int") + 1, F.lit(1))).otherwise(out)
        return out
    return F.array_join(F.transform(F.split(value, ""), one), "")


def _stand_in(kind: Column, entity: Column, gender: Column, seed: Column) -> Column:
    """A candidate for an entity, in the form that ``_entity`` gives."""
    octets = [F.lit(240) + F.pmod(_number(seed, 0), F.lit(15)), *[F.pmod(_number(seed, k), F.lit(256)) for k in (1, 2, 3)]]
    given = None
    for (script, which), pool in GIVEN_NAMES.items():
        fits = (gender == which) & (entity.rlike(rf"\p{{Is{script.capitalize()}}}"))
        given = F.when(fits, _pick(pool, _number(seed, 99))) if given is None else given.when(fits, _pick(pool, _number(seed, 99)))
    family = F.initcap(_reshaped(F.substring_index(entity, " ", -1), seed))
    name = F.when(entity.contains(" "), F.concat_ws(" ", given.otherwise("Alex"), family)).otherwise(family)
    mail = F.concat(_reshaped(F.substring_index(entity, "@", 1), seed), F.lit("."), F.lower(F.hex(F.pmod(_number(seed, 98), F.lit(1 << 24)))),
                    F.lit("@example."), _pick(("com", "net", "org"), _number(seed, 97)))
    hexadecimal = F.substr(F.sha2(seed, 512), F.lit(1), F.length(entity))
    return (F.when((kind == "secret") & entity.rlike(r"\A[0-9a-f]+\z"), hexadecimal).when(kind == "ip", F.concat_ws(".", *[o.cast("string") for o in octets])).when(kind == "email", mail)
            .when(kind == "name", name).otherwise(_reshaped(entity, seed)))


def _written_like(stand_in: Column, mention: Column) -> Column:
    """The digits of a stand-in in the layout of a mention."""
    def one(char: Column, at: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(mention, F.lit(1), at + 1), r"\D", ""))
        return F.when(char.rlike(r"\d"), F.substr(stand_in, before, F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.split(mention, ""), one), "")


def stand_ins(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, entity, stand_in)`` for distinct ``(kind, entity, gender)``, without two alike and
    without one that is itself a real entity."""
    secret = F.sha2(F.lit(key), 256)
    draw = lambda df: df.withColumn("stand_in", _stand_in(
        F.col("kind"), F.col("entity"), F.col("gender"), F.sha2(F.concat_ws("\x1f", secret, "kind", "entity", F.col("draws").cast("string")), 256)))
    table = written(draw(entities.withColumn("draws", F.lit(0))), "stand_ins")
    while True:
        same = F.when(F.col("kind") == "name", F.lower("stand_in")).otherwise(F.col("stand_in"))
        first = (table.groupBy("kind", same.alias("same")).agg(F.min("entity").alias("owner"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1").select("kind", "same", "owner"))
        real = table.select("kind", F.col("entity").alias("same"), F.lit(None).cast("string").alias("owner"))
        taken = table.select("kind", same.alias("same")).join(real, ["kind", "same"])
        clash = written(first.unionByName(taken).groupBy("kind", "same").agg(
            F.when(F.count("owner") == F.count(F.lit(1)), F.min("owner")).alias("owner")), "clashes")
        if not clash.limit(1).count():
            return table.select("kind", "entity", "stand_in")
        again = table.withColumn("same", same).join(clash.withColumn("hit", F.lit(True)), ["kind", "same"], "left")
        lost = F.coalesce(F.col("hit") & ~F.col("entity").eqNullSafe(F.col("owner")), F.lit(False))
        again = again.withColumn("draws", F.col("draws") + lost.cast("int")).select("kind", "entity", "gender", "draws")
        table = written(draw(again), "stand_ins")


def pseudonymize(documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, replaced)`` for every document: its text with stand-ins, and how many it has."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.withColumn("mentions", F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(ANY), 0))
    some = written(found.where(F.size("mentions") > 0).withColumn("row", F.monotonically_increasing_id())
                   .withColumn("gaps", F.split("text", ANY, -1)).select("row", "id", "mentions", "gaps"), "mentions")
    gender = F.when(F.col("mention").rlike(rf"\A(?:{_FEMALE})\b"), "f").otherwise("m")
    each = some.select("row", F.posexplode("mentions").alias("at", "mention")).withColumn("kind", _kind(F.col("mention"))) \
        .select("row", "at", "mention", "kind", _entity(F.col("kind"), F.col("mention")).alias("entity"), gender.alias("gender"))
    entities = each.groupBy("kind", "entity").agg(F.min("gender").alias("gender"))
    table = stand_ins(entities, key)
    like = (F.when(F.col("kind").isin("card", "phone", "ssn"), _written_like(F.col("stand_in"), F.col("mention")))
            .when(F.col("kind") == "name", F.concat(F.regexp_extract("mention", rf"\A{_TITLE}", 0), "stand_in")).otherwise(F.col("stand_in")))
    new = (each.join(table, ["kind", "entity"]).select("row", F.struct("at", like.alias("new")).alias("n"))
           .groupBy("row").agg(F.sort_array(F.collect_list("n")).alias("new")))
    text = let(F.col("new"), lambda n: F.array_join(F.flatten(F.transform(
        F.col("gaps"), lambda gap, i: F.array(gap, F.coalesce(F.get(n, i)["new"], F.lit(""))))), ""))
    changed = some.join(new, "row").select("id", text.alias("text"), F.size("mentions").alias("replaced"))
    same = texts.where(~F.coalesce(F.col("text").rlike(ANY), F.lit(False))).select("id", "text", F.lit(0).alias("replaced"))
    return same.unionByName(changed).toDF(id_col, text_col, "replaced")
