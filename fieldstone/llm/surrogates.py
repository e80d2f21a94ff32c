"""Replacing personal data by invented data of the same kind.

Mail addresses, IPv4 addresses, phone numbers, long account or card numbers and
names after a title are replaced by keyed surrogates: the same person or number
gets the same surrogate in every document and in every way of writing it, two
different ones never share a surrogate, and no surrogate equals a value that
the corpus itself contains. A surrogate keeps its original's punctuation, length and case;
names keep their script, and their gender as far as the title tells it. Surnames
and given names have surrogates of their own, so a person keeps the surname when
the given name is left out; phone numbers keep their country prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstone.llm.scratch import Scratch, unused_name

MALE = "Mr|Herr|Señor|Monsieur|г-н"
FEMALE = "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|г-жа"
NEUTRAL = "Dr|Prof"
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
PHONE = r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
NUMBER = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)"
NAME = rf"(?<!\p{{L}})(?:{MALE}|{FEMALE}|{NEUTRAL})\.? \p{{Lu}}\p{{Ll}}{{1,30}}(?: \p{{Lu}}\p{{Ll}}{{1,30}})?"
ENTITY = f"{MAIL}|{IP}|{PHONE}|{NUMBER}|{NAME}"

GIVEN = {  # given names by script and gender; the neutral ones serve either
    ("latin", "male"): "Adrian Bruno Colin Daniel Emil Felix Georg Henri Ivan Jonas Kevin Lucas Martin Noel Oscar Paul",
    ("latin", "female"): "Alice Bianca Clara Diana Elena Flora Greta Helen Irene Julia Karen Laura Marta Nina Olga Paula",
    ("latin", "neutral"): "Alex Charlie Dominique Eden Jamie Jules Kim Lou Morgan Noa Robin Sam Sascha Sidney Toni Yael",
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Леонид Максим Никита Олег Павел Роман Семён Тимур",
    ("cyrillic", "female"): "Алина Вера Галина Дарья Елена Жанна Ирина Ксения Лидия Марина Нина Ольга Полина Раиса Софья Юлия",
    ("cyrillic", "neutral"): "Саша Женя Валя Слава Паша Тоня Шура Никита Вася Юра Лёня Мика Яша Гриша Миша Лёва",
}
SYLLABLES = {
    "latin": "ba del fen gor hal jin kel lom mar nes pol ran sil tov ver zan",
    "cyrillic": "ба дел фен гор хал жин кел лом мар нес пол ран сил тов вер зан",
}


def _kind(mention: Column) -> Column:
    return (F.when(mention.contains("@"), "mail").when(mention.rlike(f"^(?:{IP})$"), "ip")
            .when(mention.rlike(r"^[+(\d]"), "number").otherwise("name"))


def _bare_name(mention: Column) -> Column:
    return F.regexp_replace(mention, rf"^(?:{MALE}|{FEMALE}|{NEUTRAL})\.? ", "")


def _country(mention: Column) -> Column:
    """The country prefix of a phone number that can also be written without one, which has ten more digits; else nothing."""
    rest = F.regexp_replace(F.regexp_replace(mention, COUNTRY, ""), r"\D", "")
    return F.when(F.length(rest) == 10, F.regexp_extract(mention, COUNTRY, 0)).otherwise("")


def _after(mention: Column, prefix: Column) -> Column:
    return F.substring(mention, F.length(prefix) + 1, F.length(mention))


def _identity(kind: Column, mention: Column) -> Column:
    """What mentions of one person or number have in common."""
    return (F.when(kind == "mail", F.lower(mention)).when(kind == "number", F.regexp_replace(_after(mention, _country(mention)), r"\D", ""))
            .when(kind == "name", F.lower(_bare_name(mention))).otherwise(mention))


def _gender(mention: Column) -> Column:
    return F.when(mention.rlike(f"^(?:{FEMALE})\\b"), "female").when(mention.rlike(f"^(?:{MALE})\\b"), "male").otherwise("neutral")


def _byte(digest: Column, at: Column | int) -> Column:
    """Byte ``at`` (from 0, taken round) of a hex digest."""
    place = (F.lit(at) if isinstance(at, int) else at) % 64
    return F.conv(F.substring(digest, place * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _substituted(value: Column, digest: Column) -> Column:
    """``value`` with each letter and digit replaced by a keyed one of its class; the first digit of a number is not 0."""
    chars = F.split(value, "")

    def swap(c: Column, i: Column) -> Column:
        number = _byte(digest, i)
        pick = lambda letters: F.substring(F.lit(letters), number % len(letters) + 1, F.lit(1))
        return (F.when(c.rlike(r"\d"), pick("0123456789")).when(c.rlike(r"[\p{IsCyrillic}]"), pick("абвгдежзиклмнопрстуфхцчшэюя"))
                .when(c.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz"))
                .otherwise(c))

    return F.array_join(F.transform(chars, swap), "")


def _named(kind: Column, identity: Column, gender: Column, digest: Column) -> Column:
    """A surname of four syllables or a given name, in the name's script.

    Each further attempt adds a syllable, so there are names for any number of people.
    """
    def whole(script: str) -> Column:
        part = lambda words, at: F.element_at(F.split(F.lit(words), " "), _byte(digest, at) % 16 + 1)
        syllables = F.transform(F.sequence(F.lit(1), F.col("attempt") + 4), lambda i: part(SYLLABLES[script], i))
        given = F.coalesce(*[F.when(gender == g, part(GIVEN[script, g], 0)) for g in ("male", "female", "neutral")])
        longer = F.concat(given, F.array_join(F.slice(syllables, F.lit(5), F.col("attempt")), ""))
        return F.when(kind == "given", longer).otherwise(F.initcap(F.array_join(syllables, "")))

    return F.when(identity.rlike(r"\p{IsCyrillic}"), whole("cyrillic")).otherwise(whole("latin"))


def _surrogate(key: str) -> Column:
    """The surrogate of ``kind, identity, gender`` at the given ``attempt``."""
    kind, identity = F.col("kind"), F.col("identity")
    sha = lambda n: F.sha2(F.concat_ws("\u0001", F.lit(f"{key}{n}"), kind, identity, F.col("attempt").cast("string")), 256)
    digest = F.concat(sha(0), sha(1))
    local = _substituted(F.substring_index(identity, "@", 1), digest)
    domain = F.element_at(F.array(*[F.lit(f"example.{end}") for end in ("com", "net", "org")]), _byte(digest, 63) % 3 + 1)
    octets = F.concat_ws(".", *[(_byte(digest, i) % 254 + 1).cast("string") for i in range(4)])
    return (F.when(kind == "mail", F.concat(local, F.lit("@"), F.substring(digest, 1, 6), F.lit("."), domain))
            .when(kind == "ip", octets).when(kind == "number", _substituted(identity, digest))
            .otherwise(_named(kind, identity, F.col("gender"), digest)))


def _written_like(mention: Column, kind: Column, surrogate: Column) -> Column:
    """A surrogate in the form of one mention: its number's punctuation, its name's title."""
    prefix = _country(mention)
    local = _after(mention, prefix)
    chars = F.split(local, "")
    nth = lambda i: F.length(F.regexp_replace(F.substring(local, F.lit(1), i + 1), r"\D", ""))
    filled = F.array_join(F.transform(chars, lambda c, i: F.when(c.rlike(r"\d"), F.substring(surrogate, nth(i), F.lit(1))).otherwise(c)), "")
    title = F.regexp_extract(mention, rf"^(?:{MALE}|{FEMALE}|{NEUTRAL})\.? ", 0)
    return F.when(kind == "number", F.concat(prefix, filled)).when(kind == "name", F.concat(title, surrogate)).otherwise(surrogate)


def distinct_surrogates(people: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """``kind, identity, surrogate`` for distinct ``people(kind, identity, gender)``, no surrogate used twice.

    Whoever loses a surrogate to another, or drew one that the corpus
    contains, draws again. Given names may be common ones: they never stand
    without a surname.
    """
    taken = people.where("kind != 'given'").select("kind", F.lower("identity").alias("used")).distinct()
    drawn, step = people.withColumn("attempt", F.lit(0)), 0
    while True:
        drawn = scratch.store(drawn.withColumn("surrogate", _surrogate(key)), f"drawn-{step}")
        used = F.lower("surrogate")
        first = drawn.groupBy("kind", used.alias("used")).agg(F.min(F.struct("attempt", "identity")).alias("winner"), F.count(F.lit(1)).alias("n"))
        clash = first.join(taken.withColumn("known", F.lit(True)), ["kind", "used"], "left").where("n > 1 or known")
        clash = scratch.store(clash, f"clash-{step}")
        if clash.isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        step += 1
        joined = drawn.withColumn("used", used).join(clash, ["kind", "used"], "left")
        again = F.col("winner").isNotNull() & (F.col("known").isNotNull() | (F.col("winner.identity") != F.col("identity")))
        drawn = joined.select("kind", "identity", "gender", (F.col("attempt") + again.cast("int")).alias("attempt"))


def person_surrogates(people: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """``kind, identity, surrogate`` for distinct ``people(kind, identity, gender)``, with names put together from their parts."""
    is_name, identity = F.col("kind") == "name", F.col("identity")
    full = is_name & identity.contains(" ")
    alone = F.concat(F.lit("\u0001"), identity)  # matches no given name, and spreads the rows without one
    people = scratch.store(people.withColumn("main", F.when(is_name, F.substring_index(identity, " ", -1)).otherwise(identity))
                           .withColumn("given", F.when(full, F.concat_ws(" ", "gender", F.substring_index(identity, " ", 1))).otherwise(alone)), "people")
    parts = people.select("kind", F.col("main").alias("identity"), F.lit("neutral").alias("gender")).unionByName(
        people.where(full).select(F.lit("given").alias("kind"), F.col("given").alias("identity"), "gender")).distinct()
    known = distinct_surrogates(scratch.store(parts, "parts"), key, scratch)
    main = known.where("kind != 'given'").select("kind", F.col("identity").alias("main"), F.col("surrogate").alias("last"))
    given = known.where("kind = 'given'").select(F.col("identity").alias("given"), F.col("surrogate").alias("first"))
    return people.join(main, ["kind", "main"]).join(given, "given", "left").select("kind", "identity", F.concat_ws(" ", "first", "last").alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in its texts replaced, and ``n_replaced``, the number of replacements.

    Rows without personal data, null and empty texts stay as they are;
    repeated rows get equal texts. A column named ``n_replaced`` is not
    overwritten: the new one gets an underscore.
    """
    scratch = Scratch(docs.sparkSession, "surrogates")
    place, found, filled, count = (unused_name(docs, c) for c in ("place", "mentions", "filled", "n_replaced"))
    mentions = F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0))
    affected = F.coalesce(F.col(text).rlike(ENTITY), F.lit(False))
    marked = scratch.store(docs.where(affected).withColumn(found, mentions).withColumn(place, F.monotonically_increasing_id()), "marked")
    listed = marked.select(F.col(place).alias("row"), F.posexplode(found).alias("at", "mention"))
    kind = _kind(F.col("mention"))
    forms = scratch.store(listed.select("mention").distinct().withColumn("kind", kind)
                          .withColumn("identity", _identity(F.col("kind"), F.col("mention"))), "forms")
    people = forms.groupBy("kind", "identity").agg(F.min(_gender(F.col("mention"))).alias("gender"))
    known = person_surrogates(people, key, scratch)
    written = scratch.store(forms.join(known, ["kind", "identity"])
                            .select("mention", _written_like(F.col("mention"), F.col("kind"), F.col("surrogate")).alias("instead")), "written")
    by_row = (listed.join(written, "mention").groupBy(F.col("row").alias(place))
              .agg(F.sort_array(F.collect_list(F.struct("at", "instead"))).alias(found)))
    between = F.split(F.col(text), ENTITY, -1)
    pairs = F.zip_with(between, F.col(filled), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))
    joined = F.array_join(F.flatten(pairs), "")
    rebuilt = (marked.drop(found).join(by_row, place).withColumn(filled, F.col(f"{found}.instead"))
               .select(*[joined.alias(c) if c == text else F.col(c) for c in docs.columns], F.size(filled).cast("long").alias(count)))
    return docs.where(~affected).withColumn(count, F.lit(0).cast("long")).unionByName(rebuilt)
