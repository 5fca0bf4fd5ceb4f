"""Personal data replaced by surrogates of the same kind.

Entities are found by patterns: e-mail addresses, phone numbers, payment cards, IP addresses,
IBANs, national ids, long hexadecimal secrets, and names behind a form of address or title.  Where a
text names someone that way, the bare surname elsewhere in that text counts too.  Each distinct
value gets a surrogate from a keyed hash, so one person stays one person over all documents, while
nobody without the key can go back.  Surrogates keep type and format: separators, letter case, script, a
card's checksum, and the gender that the form of address tells.

Surrogates are checked for collisions: where two values got the same one, or one equals a real
value of the corpus, it is drawn anew until all are distinct.

Everything runs as DataFrame functions over distinct values; a value that half of all documents
hold is one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import discard, materialize

# Forms of address by gender.
MALE = ("Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "Госпожа")
# Titles that tell no gender.
NEUTRAL = ("Dr", "Prof", "Professor", "Doktor", "Docteur", "Доктор", "доктор", "Профессор", "профессор")
_TITLE = "|".join(sorted(MALE + FEMALE + NEUTRAL, key=len, reverse=True))
# Two characters or more; an apostrophe with a single letter, as in a genitive, is no part of a name.
_NAME = r"(?=.[\p{L}'’-])\p{Lu}\p{L}*+(?:-\p{L}++|['’]\p{L}{2,}+)*+"
PERSON = ("surname", "given", "given_male", "given_female")
_B, _E = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"

PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ip": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\p{L}\p{N}]|\.\d)",
    "iban": _B + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?" + _E,
    "secret": _B + r"(?=[0-9a-fA-F]*[0-9])(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{24,}+" + _E,
    "card": _B + r"(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3\d{3}([ -]?)\d{6}\2\d{5}|\d{13,19})" + _E,
    "national_id": _B + r"\d{3}-\d{2}-\d{4}" + _E,
    "phone": r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
    r"|0[1-9](?:[ .-]\d{2}){4}|\(?0\d{2,4}\)?(?: ?[/-] ?| )\d{5,8})" + _E,  # national numbers: French, German
    "person": _B + rf"(?:{_TITLE})\.? {_NAME}(?: {_NAME})?",
}
# Groups are numbered over the whole pattern, so the card's back references move by one.
ENTITY = "(" + "|".join(PATTERNS.values()) + ")"
ENTITY = ENTITY.replace(r"\2", r"\3").replace(r"\1", r"\2")

# A word that may be a surname without its form of address.
BARE_NAME = f"({_B}{_NAME}{_E})"

# What every entity has at least: a digit, an @ or a form of address.  Rules out most texts fast.
HINT = rf"[0-9@]|(?=[{''.join(sorted({t[0] for t in MALE + FEMALE + NEUTRAL}))}])(?:{_TITLE})"

# Syllables of surrogate words, and the endings that show gender, by script.
_SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga ge ka ke ko la le lo ma me mi na ne no pa pe ra re ri sa se so ta te to va ve vi za",
    "cyrillic": "ба бе бо да де до га ге ка ке ко ла ле ло ма ме ми на не но па пе ра ре ри са се со та те то ва ве ви за",
}
_ENDINGS = {("latin", "male"): "n", ("latin", "female"): "ia", ("cyrillic", "male"): "н", ("cyrillic", "female"): "ия"}


def _kind(entity: Column) -> Column:
    """Which pattern an entity fits as a whole, in their order."""
    whole = [F.when(entity.rlike(rf"\A(?:{p})\z"), F.lit(k)) for k, p in PATTERNS.items()]
    return F.coalesce(*whole)


def _number(seed: Column, place: Column | int, sides: int) -> Column:
    """A number below ``sides`` from four digits of a hexadecimal seed, read round."""
    at = F.pmod(F.lit(place) if isinstance(place, int) else place, F.lit(30)) * 4 + 1
    return F.pmod(F.conv(F.substring(seed, at, F.lit(4)), 16, 10).cast("int"), F.lit(sides))


def _pick(seed: Column, place: Column | int, choices: str) -> Column:
    """One character of ``choices``."""
    return F.substring(F.lit(choices), _number(seed, place, len(choices)) + 1, F.lit(1))


def _characters(value: Column, seed: Column, letters: str) -> Column:
    """Digits for digits and ``letters`` for letters; everything else and the case stay."""
    signs = F.split(value, "")
    drawn = F.transform(
        signs,
        lambda c, i: F.when(c.rlike(r"\d"), _pick(seed, i, "0123456789"))
        .when(c.rlike(r"\p{Lu}"), F.upper(_pick(seed, i, letters)))
        .when(c.rlike(r"\p{L}"), _pick(seed, i, letters))
        .otherwise(c),
    )
    return F.array_join(drawn, "")


def _word(seed: Column, script: str, syllables: Column) -> Column:
    listed = F.array(*[F.lit(s) for s in _SYLLABLES[script].split()])
    count = len(_SYLLABLES[script].split())
    return F.array_join(F.transform(F.sequence(F.lit(1), syllables), lambda i: F.element_at(listed, _number(seed, i, count) + 1)), "")


def _surrogate(key: str) -> Column:
    """The surrogate of columns kind, value and attempt.  Values are canonical: see ``_atoms``."""
    kind, value = F.col("kind"), F.col("value")
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, F.col("attempt").cast("string")), 512)
    digits = _characters(value, seed, "abcdefghijkmnopqrstuvwxyz")
    # The first digit tells a card's network or a phone's country.
    digits = F.when(kind.isin("card", "phone"), F.concat(F.substring(value, 1, 1), F.substring(digits, F.lit(2), F.length(digits)))).otherwise(digits)
    checked = F.element_at(  # the last digit that gives the checksum the value has
        F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), d.cast("string"))),
            lambda n: F.call_function("luhn_check", n),
        ),
        1,
    )
    octets = F.concat_ws(".", *[(_number(seed, i, 254) + 1).cast("string") for i in range(4)])
    mail = F.concat(_word(seed, "latin", F.lit(4)), _pick(seed, 20, "0123456789"), _pick(seed, 21, "0123456789"), F.lit("@"))
    mail = F.concat(mail, _word(F.reverse(seed), "latin", F.lit(3)), F.lit(".example.org"))
    out = F.when(kind == "card", F.when(F.call_function("luhn_check", value), checked).otherwise(digits)).when(kind == "ip", octets).when(kind == "email", mail)
    out = out.when(kind == "secret", _characters(value, seed, "abcdef"))
    out = out.when(kind == "iban", F.concat(F.substring(value, 1, 2), _characters(F.substring(value, F.lit(3), F.length(value)), seed, "abcdefgh")))
    for script in _SYLLABLES:
        written = value.rlike(r"\A\p{IsCyrillic}") if script == "cyrillic" else ~value.rlike(r"\A\p{IsCyrillic}")
        word = _word(seed, script, F.lit(3) + F.least("attempt", F.lit(20)))
        for gender in ("male", "female"):
            out = out.when(written & (kind == f"given_{gender}"), F.concat(word, F.lit(_ENDINGS[script, gender])))
        out = out.when(written & kind.isin("surname", "given"), word)
    return out.otherwise(digits)


def _atoms(entities: DataFrame) -> DataFrame:
    """Split entities into the values that get surrogates: (entity, kind, value, place).

    A number stands for its digits, however it is grouped, and a mail address or name for its lower
    case, so all spellings of a value share a surrogate.  A name behind a form of address is a
    surname, or a given name and a surname.
    """
    entity = F.col("entity")
    kind = _kind(entity)
    words = F.split(entity, " ")
    title = F.regexp_replace(words[0], r"\.$", "")
    given = F.when(title.isin(*FEMALE), "given_female").when(title.isin(*MALE), "given_male").otherwise("given")
    person = F.transform(
        F.slice(words, F.lit(2), F.size(words) - 1),
        lambda w, i: F.struct(F.when(i == F.size(words) - 2, F.lit("surname")).otherwise(given).alias("kind"), F.lower(w).alias("value")),
    )
    plain = (
        F.when(kind.isin("card", "phone", "national_id"), F.regexp_replace(entity, r"\D", ""))
        .when(kind == "iban", F.regexp_replace(entity, " ", ""))
        .when(kind == "ip", entity)
        .otherwise(F.lower(entity))
    )
    single = F.array(F.struct(kind.alias("kind"), plain.alias("value")))
    parts = entities.select("entity", F.posexplode(F.when(kind == "person", person).otherwise(single)))
    return parts.select("entity", F.col("pos").alias("place"), "col.kind", "col.value")


def _dealt(distinct: DataFrame) -> DataFrame:
    """Distinct values over all cores: they are few bytes, but rewriting each takes long."""
    return distinct.repartition(distinct.sparkSession.sparkContext.defaultParallelism, *distinct.columns)


def _distinct_surrogates(atoms: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate): no surrogate twice in a kind, and none that is a real value."""
    real = atoms.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
    drawn = materialize(_dealt(atoms.select("kind", "value").distinct()).withColumn("attempt", F.lit(0)))
    while True:
        named = drawn.withColumn("surrogate", _surrogate(key))
        same = Window.partitionBy("kind", "surrogate").orderBy("attempt", "value")
        ranked = named.withColumn("turn", F.row_number().over(same)).join(real, ["kind", "surrogate"], "left")
        again = (F.col("turn") > 1) | F.col("real").isNotNull()
        checked = materialize(ranked.select("kind", "value", "surrogate", "attempt", again.alias("again")))
        discard(drawn)
        if checked.where("again").isEmpty():
            return checked.select("kind", "value", "surrogate")
        drawn = materialize(checked.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt")))
        discard(checked)


def _in_format(entity: Column, surrogate: Column) -> Column:
    """Put a surrogate's characters into the grouping of the entity."""

    def place(sign: Column, at: Column) -> Column:
        before = F.regexp_replace(F.substring(entity, F.lit(1), at + 1), r"[^\p{L}\p{N}]", "")
        return F.when(sign.rlike(r"[\p{L}\p{N}]"), F.substring(surrogate, F.length(before), F.lit(1))).otherwise(sign)

    return F.array_join(F.transform(F.split(entity, ""), place), "")


def surrogate_table(found: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for the distinct entities of ``found``."""
    atoms = materialize(_atoms(materialize(_dealt(found.select("entity").distinct()))).where(F.col("kind").isNotNull()))
    named = atoms.join(_distinct_surrogates(atoms, key), ["kind", "value"])
    entity, surrogate = F.col("entity"), F.col("surrogate")
    word = F.element_at(F.split(entity, " "), F.col("place") + 2)
    word = F.when(F.length(word) > 1, word)
    written = (
        F.when(F.col("kind").isin(*PERSON), F.when(word == F.upper(word), F.upper(surrogate)).otherwise(F.initcap(surrogate)))
        .when(F.col("kind").isin("card", "phone", "national_id", "iban"), _in_format(entity, surrogate))
        .when((entity == F.upper(entity)) & (F.col("kind") != "ip"), F.upper(surrogate))
        .otherwise(surrogate)
    )
    parts = named.select("entity", "kind", F.struct("place", written.alias("written")).alias("part"))
    whole = parts.groupBy("entity").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.min("kind").alias("kind"))
    text = F.array_join("parts.written", " ")
    person = F.col("kind").isin(*PERSON)
    titled = F.concat(F.element_at(F.split(entity, " "), 1), F.lit(" "), text)
    return whole.select("entity", F.when(person, titled).otherwise(text).alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents, all columns kept, with each entity in ``text`` replaced by its surrogate.

    Texts without an entity, null and empty ones included, stay as they are, to the character.
    Repeated rows stay repeated and get the same surrogates; texts of any length are read whole, and
    an empty table stays empty.
    """
    text = F.col("text")
    holds = F.coalesce(text.rlike(HINT) & text.rlike(ENTITY), F.lit(False))
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(1))
    # Copies of a text share one row of replacements.
    texts = docs.where(holds).select(F.md5("text").alias("__text"), F.array_distinct(found).alias("entities"))
    pairs = materialize(texts.dropDuplicates(["__text"]).select("__text", F.explode("entities").alias("entity")))
    mapping = materialize(surrogate_table(pairs, key))
    known = pairs.join(mapping, "entity").groupBy("__text")
    surname = F.struct(*[F.element_at(F.split(c, " "), -1).alias(c) for c in ("entity", "surrogate")])
    known = known.agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("__map"),
        F.map_from_entries(F.collect_set(F.when(F.col("entity").rlike(rf"\A(?:{_TITLE})\.? "), surname))).alias("__names"),
    )

    def without_names(piece: Column) -> Column:
        """Text between entities, with the surnames that the text's entities tell replaced."""
        names = F.regexp_extract_all(piece, F.lit(BARE_NAME), F.lit(1))
        changed = F.zip_with(F.split(piece, BARE_NAME, -1), names, lambda rest, n: F.concat(rest, F.coalesce(F.col("__names")[n], n, F.lit(""))))
        return F.when(F.size("__names") > 0, F.array_join(changed, "")).otherwise(piece)

    between = F.split("text", ENTITY, -1)
    joined = F.zip_with(between, found, lambda piece, e: F.concat(without_names(piece), F.coalesce(F.col("__map")[e], e, F.lit(""))))
    columns = [F.array_join(joined, "").alias("text") if c == "text" else F.col(c) for c in docs.columns]
    changed = docs.where(holds).withColumn("__text", F.md5("text")).join(materialize(known), "__text").select(*columns)
    return docs.where(~holds).unionByName(changed)
