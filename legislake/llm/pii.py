"""Personal data replaced by keyed surrogates of the same kind.

Found are e-mail addresses, IPv4 addresses, payment-card numbers, phone numbers and names after a
form of address, with all further mentions of these names and their surnames in the same text. Spellings of one identity (upper case, punctuation of a number) share a
canonical form, and each canonical form gets one surrogate in the whole corpus, so
mentions stay linked. Surrogates that collide with each other or with a real identity are drawn
anew until all are distinct. A surrogate keeps the kind and format: digits stay where they
stood, card numbers stay valid, and names keep their form of address, gender and script.

Null texts stay null. Texts without personal data stay as they are, byte for byte. Rows that
repeat a doc_id are cleaned each on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legislake.session import checkpoint_dir

EMAIL = r"(?<![\w.%+-])[\w.%+-]++(?<=[\w%+-])@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
# Card numbers in one piece or in printed groups; 19 digits in groups only where such cards exist.
CARD = (
    r"(?<![\w+])(?:\d{13,19}|(?:5[0678]|6[237])\d\d(?:[ -]\d{4}){3}[ -]\d{3}(?![.-]\d)|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)"
)
# Phone numbers of three, three and four digits, or others with a country code; none ends inside a dotted number.
PHONE = (
    r"(?<![\w(+])(?:\+\d{1,3}[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d){5,9}(?<=\d\d)|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\w|\.\d)"
)
# Card numbers in unusual groups, looked for where no phone number starts.
LOOSE_CARD = r"(?<![\w+])\d(?:[ -]?\d){12,15}(?!\w|[.-]\d)"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|Госпожа|Κυρία"
MALE = r"Mr|Herr|Monsieur|Señor|Sr|Signor|Господин|Κύριος"
TITLE = rf"(?:{FEMALE}|{MALE}|Dr)\.? "
WORD = rf"(?!{TITLE})\p{{Lu}}[\p{{L}}'-]+"
NAME = rf"(?<!\p{{L}}){TITLE}{WORD}(?: {WORD})?"
ENTITY = f"{EMAIL}|{IP}|{CARD}|{PHONE}|{LOOSE_CARD}|{NAME}"

# Given names by script and gender, and syllables for surnames by script.
GIVEN = {
    ("latin", "f"): "Anna Clara Elena Julia Laura Maria Nora Sofia".split(),
    ("latin", "m"): "Adam Daniel Leo Lucas Martin Oscar Paul Simon".split(),
    ("cyrillic", "f"): "Анна Вера Елена Ирина Мария Нина Ольга Юлия".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Иван Максим Олег Павел Юрий".split(),
    ("greek", "f"): "Άννα Ελένη Ειρήνη Μαρία Νίκη Σοφία Χριστίνα Ζωή".split(),
    ("greek", "m"): "Αλέξης Γιώργος Δημήτρης Κώστας Νίκος Παύλος Πέτρος Στέφανος".split(),
}
SYLLABLES = {
    "latin": "ba de ki lo mu na re si to va wen zor fel gan hul jar".split(),
    "cyrillic": "ба де ки ло му на ре си то ва вен зор фел ган хул яр".split(),
    "greek": "βα δε κι λο μου να ρε σι το φα βεν ζορ φελ γαν χουλ ιαρ".split(),
}


def kind_of(entity: Column) -> Column:
    return (
        F.when(entity.contains("@"), "email").when(entity.rlike(r"^\p{L}"), "name")
        .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
        .when(entity.rlike(r"^\d(?:[ -]?\d){12,18}$"), "card").otherwise("phone")
    )


def canonical(entity: Column) -> Column:
    """One form for all spellings of an identity; of a name, the words after the form of address."""
    kind = kind_of(entity)
    return (
        F.when(kind == "name", F.regexp_replace(entity, f"^{TITLE}", "")).when(kind == "email", F.lower(entity))
        .when(kind == "ip", entity).otherwise(F.regexp_replace(entity, r"\D", ""))
    )


def _draw(seed: Column, at: int, options: list[str]) -> Column:
    """One of up to 16 options by a hexadecimal digit of the seed."""
    digit = F.conv(F.substring(seed, at, 1), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, options)), digit % len(options) + 1)


def _script(value: Column, by_script: dict[str, Column]) -> Column:
    return (
        F.when(value.rlike(r"\p{IsCyrillic}"), by_script["cyrillic"]).when(value.rlike(r"\p{IsGreek}"), by_script["greek"])
        .otherwise(by_script["latin"])
    )


def _syllables(value: Column, seed: Column, n: int) -> Column:
    """`n` syllables in the script of the value."""
    return _script(value, {s: F.concat(*[_draw(seed, i, syllables) for i in range(2, n + 2)]) for s, syllables in SYLLABLES.items()})


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """A keyed stand-in for a canonical identity, of names for the surname; further attempts give others."""
    seed = F.sha2(F.concat_ws("\0", F.lit(key), kind, value, F.lit(str(attempt))), 256)
    digits = F.translate(seed, "abcdef", "274958")
    length = F.length(value)
    body = F.concat(F.substring(value, 1, 1), F.substr(digits, F.lit(1), length - 2))
    card = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), lambda n: F.call_function("luhn_check", n))[0]
    # A phone number keeps its country code: what stands before the last nine digits, or its first digit.
    code = F.greatest(length - 9, F.lit(1))
    phone = F.concat(F.substr(value, F.lit(1), code), F.substr(digits, F.lit(1), length - code))
    octet = lambda at: (F.conv(F.substring(seed, at, 2), 16, 10).cast("int") % 254 + 1).cast("string")
    ip = F.concat_ws(".", F.lit("10"), octet(1), octet(3), octet(5))
    email = F.concat(F.translate(F.substring(seed, 1, 14), "0123456789", "ghijklmnop"), F.lit("@example.com"))
    # Further attempts give longer surnames, so there are always enough.
    surname = F.initcap(_syllables(value, seed, 5 + min(attempt, 20)))
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", phone).otherwise(surname)


def given_name(value: Column, gender: Column, key: str, attempt: int) -> Column:
    """A keyed given name for a full name; each further attempt draws from sixteen times as many, with a second name behind a hyphen."""
    seed = F.sha2(F.concat_ws("\0", F.lit(key), F.lit("given"), value, F.lit(str(attempt))), 256)
    first = _script(
        value, {s: F.when(gender == "f", _draw(seed, 1, GIVEN[s, "f"])).otherwise(_draw(seed, 1, GIVEN[s, "m"])) for s in SYLLABLES}
    )
    return F.concat(first, F.lit("-"), F.initcap(_syllables(value, seed, min(attempt, 20)))) if attempt else first


def _settle(waiting: DataFrame, taken: DataFrame, draw: Callable[[int], Column]) -> DataFrame:
    """`kind`, `value` and a `surrogate` for each that is neither taken nor anyone else's.

    Of those that draw the same one, the smallest value keeps it and the others draw again.
    """
    settled, attempt = None, 0
    while settled is None or not waiting.isEmpty():
        new = (
            waiting.withColumn("surrogate", draw(attempt)).join(taken, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate").checkpoint()
        )
        settled = new if settled is None else settled.union(new)
        taken = taken.union(new.select("kind", "surrogate"))
        waiting = waiting.join(new, ["kind", "value"], "left_anti").checkpoint()
        attempt += 1
    return settled


def distinct_surrogates(identities: DataFrame, key: str) -> DataFrame:
    """`kind`, `value` and `surrogate` for distinct identities (`kind`, `value`, `gender`).

    A surrogate is no real identity and no one else's surrogate. Each surname gets one first, which all
    its bearers share; full names then differ by their given names.
    """
    checkpoint_dir(identities.sparkSession)
    identities = identities.checkpoint()
    full = (F.col("kind") == "name") & F.col("value").contains(" ")
    last = F.substring_index("value", " ", -1)
    single = identities.select("kind", F.when(full, last).otherwise(F.col("value")).alias("value")).distinct().checkpoint()
    kind, value = F.col("kind"), F.col("value")
    singles = _settle(single, single.select("kind", value.alias("surrogate")), lambda attempt: surrogate(kind, value, key, attempt))
    surnames = singles.where("kind = 'name'").select(value.alias("_last"), F.col("surrogate").alias("_surname"))
    people = identities.where(full).withColumn("_last", last).join(surnames, "_last").checkpoint()
    return singles.union(
        _settle(
            people, people.select("kind", value.alias("surrogate")),
            lambda attempt: F.concat_ws(" ", given_name(value, F.col("gender"), key, attempt), "_surname"),
        )
    )


def _in_format(entity: Column, replacement: Column) -> Column:
    """The surrogate written as the entity was: a number's digits in their places, a name behind its form of address."""
    kind = kind_of(entity)
    char = lambda i: F.substr(entity, i, F.lit(1))
    nth = lambda i: F.length(F.regexp_replace(F.substr(entity, F.lit(1), i), r"\D", ""))
    number = F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(entity)), lambda i: F.when(char(i).rlike(r"\d"), F.substr(replacement, nth(i), F.lit(1))).otherwise(char(i))
        ),
        "",
    )
    return (
        F.when(kind.isin("card", "phone"), number).when(kind == "name", F.concat(F.regexp_extract(entity, f"^{TITLE}", 0), replacement))
        .otherwise(replacement)
    )


def entity_pattern(text: Column) -> Column:
    """The pattern of a text's personal data: all entities, and the names and surnames found in it wherever they stand alone."""
    names = F.transform(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), lambda n: F.regexp_replace(n, f"^{TITLE}", ""))
    # In descending order a longer name comes before its own beginning.
    known = F.sort_array(F.array_distinct(F.concat(names, F.transform(names, lambda n: F.substring_index(n, " ", -1)))), asc=False)
    return F.when(F.size(known) > 0, F.concat(F.lit(rf"{ENTITY}|(?<!\p{{L}})(?:"), F.array_join(known, "|"), F.lit(r")(?!\p{L})"))).otherwise(ENTITY)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """`doc_id`, the `text` with surrogates in place of personal data, and `n_replaced`, how many mentions were replaced."""
    found = docs.select("doc_id", "text", entity_pattern(F.col("text")).alias("pattern")).select(
        "*", F.coalesce(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), F.array()).alias("found")
    )
    clean, marked = found.where("size(found) = 0"), found.where("size(found) > 0")
    # Texts with the same mentions, copies above all, share one row from here on.
    mentions = marked.select("found").distinct().select("found", F.explode(F.array_distinct("found")).alias("entity"))
    mentions = mentions.select("*", kind_of(F.col("entity")).alias("kind"), canonical(F.col("entity")).alias("value")).checkpoint()
    gender = F.when(F.col("entity").rlike(rf"^(?:{FEMALE})\b"), "f").otherwise("m")
    identities = mentions.groupBy("kind", "value").agg(F.min(gender).alias("gender"))
    written = mentions.join(distinct_surrogates(identities, key), ["kind", "value"]).select(
        "found", F.struct("entity", _in_format(F.col("entity"), F.col("surrogate")).alias("written")).alias("pair")
    )
    by_text = written.groupBy("found").agg(F.map_from_entries(F.collect_list("pair")).alias("written"))
    replaced = marked.join(by_text, "found").select(
        "doc_id",
        F.array_join(
            F.zip_with(
                F.split("text", F.col("pattern"), -1), "found", lambda plain, entity: F.concat(plain, F.coalesce(F.col("written")[entity], F.lit("")))
            ),
            "",
        ).alias("text"),
        F.size("found").cast("long").alias("n_replaced"),
    )
    return clean.select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced")).union(replaced)
