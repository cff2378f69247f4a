"""Personal data replaced by keyed surrogates of the same type, gender, script and format.

Everything is a column expression; texts never leave the JVM. An entity's surrogate depends
only on the secret key and the entity, so one person or address has the same surrogate in every document.
Surrogates are checked against each other and against the entities themselves, and those that
clash are drawn again, so different entities stay different.

A name is found by the title before it. Each of its words has a surrogate of its own, which
also replaces the word where the same document repeats it without a title.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.scratch import stored

MALE_TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "κύριος")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "κυρία")
#: Titles of people of any gender.
OTHER_TITLES = ("Dr", "Prof", "Doctor", "Professor")
#: Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "male"): ("Adam", "Ben", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Noel", "Oscar", "Paul", "Simon"),
    ("latin", "female"): ("Alice", "Bella", "Clara", "Diana", "Elena", "Flora", "Greta", "Helena", "Ida", "Julia", "Laura", "Maria", "Nora", "Olivia", "Rosa", "Sara"),
    ("cyrillic", "male"): ("Борис", "Виктор", "Глеб", "Денис", "Иван", "Олег", "Павел", "Роман"),
    ("cyrillic", "female"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
    ("greek", "male"): ("Άρης", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Πέτρος"),
    ("greek", "female"): ("Άννα", "Δήμητρα", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"),
}
#: Consonants, vowels, and male and female endings of further given names.
SYLLABLES = {
    "latin": ("bdfgklmnprstv", "aeiou", ("n", "r", "s", "k"), ("na", "la", "ra", "sa")),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", ("н", "р", "с", "м"), ("на", "ла", "ра", "са")),
    "greek": ("βγδζκλμνπρστ", "αειο", ("νος", "ρης", "λας", "κος"), ("να", "ρα", "λια", "κη")),
}
#: Letters that stand in for others of the same script.
ALPHABETS = {"latin": "abcdefghijklmnoprstuvz", "cyrillic": "абвгдежзиклмнопрстуф", "greek": "αβγδεζηθικλμνξοπρστυφ"}

_TITLES = "|".join((*MALE_TITLES, *FEMALE_TITLES, *OTHER_TITLES))
_LETTER = r"[\p{L}\p{M}]"
_NO_TITLE = rf"(?!(?:{_TITLES})(?!{_LETTER}))"
_PARTICLES = r"(?:(?:von|van|vom|zum|zur|zu|der|den|del|della|des|dos|de|di|da|du|la|le|ter|ten|bin|ibn|y) |(?:Dr|Prof)\.? |al-|d['’])"
_NAME_WORD = rf"{_PARTICLES}{{0,4}}(?:\p{{Lu}}['’])?{_NO_TITLE}\p{{Lu}}(?:{_LETTER}++|\.)?+"
#: The words of a name that are replaced: not its particles, nor the O of O'Brien.
NAME_PART = rf"(?<!{_LETTER}){_NO_TITLE}\p{{Lu}}(?:{_LETTER}++|(?!['’]\p{{Lu}}))"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Entity types and their patterns, tried in this order.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\p{N}])",
    "access_key": r"(?<![\p{L}\p{N}])(?:AKIA|ASIA)[A-Z0-9]{16}(?![\p{L}\p{N}])",
    "ip": rf"(?<![\p{{L}}\p{{N}}.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\p{{L}}\p{{N}}]|\.\d)",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(?\d{3}\)?[ .-]\d{3}[.-]\d{4})(?!\d)",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "card": r"(?<![\p{L}\p{N}-])(?:\d{13,19}|\d{4}(?: \d{4}){2} \d{1,7}|\d{4}(?:-\d{4}){2}-\d{1,7}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})(?![\p{L}\p{N}])",
    "name": rf"(?=\p{{Lu}}|{_PARTICLES})(?<=(?:^|[^\p{{L}}])(?:{_TITLES})\.? ){_NAME_WORD}(?:(?:[ -]|(?<=\.)){_NAME_WORD}){{0,8}}",
}
ANY = "(?:" + "|".join(PATTERNS.values()) + ")"
#: Something that every entity has; texts without it need no closer look.
SIGN = rf"[0-9@]|A[KS]IA|[a-f]{{32}}|[A-F]{{32}}|(?:{_TITLES})\.? "


def _check_sum(number: Column) -> Column:
    """The sum over the digits of a card number that is a multiple of ten if the number is valid."""
    digits = F.regexp_extract_all(F.reverse(F.regexp_replace(number, r"\D", "")), F.lit("."), F.lit(0))
    doubled = F.transform(digits, lambda digit, k: F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), digit.cast("int") + 1) * (k % 2) + digit.cast("int") * (1 - k % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit)


def _kind(entity: Column) -> Column:
    """The entity's type, from its own characters."""
    digits = F.regexp_replace(entity, r"\D", "")
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"), "secret")
        .when(entity.rlike(r"^(?:AKIA|ASIA)[A-Z0-9]{16}$"), "access_key")
        .when(entity.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), "ip")
        .when(entity.rlike(r"^[A-Z]{2}\d{2}"), "iban")
        .when(entity.rlike(r"^\p{L}"), "name")
        .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
        .when(F.length(digits).between(13, 19) & ~entity.startswith("+"), F.when(entity.rlike(r"\D") | (_check_sum(entity) % 10 == 0), "card").otherwise("number"))
        .otherwise("phone")
    )


def _pick(options: Column | str, number: Column) -> Column:
    """The character of a string that a number selects."""
    text = F.lit(options) if isinstance(options, str) else options
    return F.substring(text, F.pmod(number, F.length(text)).cast("int") + 1, F.lit(1))


def _letters(word: Column, draw: Column, small: str | None = None) -> Column:
    """A word with each letter and digit replaced by one of the same script and case."""
    chars = F.regexp_extract_all(word, F.lit(r"(?s)."), F.lit(0))

    def swap(char: Column, place: Column) -> Column:
        number = F.conv(F.substring(draw, F.pmod(place, F.lit(30)) * 2 + 1, F.lit(4)), 16, 10).cast("int")
        lower = F.lower(char)
        letter = (
            F.when(lower.rlike(r"\p{IsCyrillic}"), _pick(ALPHABETS["cyrillic"], number))
            .when(lower.rlike(r"\p{IsGreek}"), _pick(ALPHABETS["greek"], number))
            .otherwise(_pick(small or ALPHABETS["latin"], number))
        )
        return (
            F.when(char.rlike(r"\p{Nd}"), _pick("0123456789", number))
            .when(~char.rlike(r"\p{L}"), char)
            .when(char == lower, letter)
            .otherwise(F.upper(letter))
        )

    return F.array_join(F.transform(chars, swap), "")


def _initial(letter: Column, key: str) -> Column:
    """Another capital letter of the same alphabet; different letters stay different."""
    old, new = "", ""
    for first, last in (("A", "Z"), ("À", "ž"), ("Α", "Ω"), ("А", "Я"), ("Ѐ", "Џ")):
        letters = [c for c in map(chr, range(ord(first), ord(last) + 1)) if c.isupper()]
        letters.sort(key=lambda c: hashlib.sha256(f"{key}|initial|{c}".encode()).digest())
        old, new = old + "".join(letters), new + "".join(letters[1:] + letters[:1])
    return F.translate(letter, old, new)


def _given_name(script: Column, gender: Column, draw: Column, rounds: int) -> Column:
    """A given name of a script and gender: a listed one first, then ones made of ever more syllables."""

    def number(place: int) -> Column:
        return F.conv(F.substring(draw, place * 4 + 1, 4), 16, 10).cast("int")

    def one_of(options: tuple[str, ...], place: int) -> Column:
        return F.element_at(F.split(F.lit(" ".join(options)), " "), F.pmod(number(place), F.lit(len(options))) + 1)

    given = F.lit(None).cast("string")
    for (name_script, name_gender), names in GIVEN_NAMES.items():
        chosen = one_of(names, 15)
        if rounds:
            consonants, vowels, *endings = SYLLABLES[name_script]
            syllables = tuple(c + v for c in consonants for v in vowels)
            parts = [one_of(syllables, k) for k in range(min(2 + rounds // 3, 15))]
            chosen = F.initcap(F.concat(*parts, one_of(endings[name_gender == "female"], 15)))
        given = F.when((script == name_script) & (gender == name_gender), chosen).otherwise(given)
    return given


def _surrogate(kind: Column, entity: Column, gender: Column, draw: Column, rounds: int) -> Column:
    """A replacement of the entity's type and format, chosen by a string of hex digits."""
    octets = F.transform(
        F.split(entity, r"\."),
        lambda octet, k: (
            F.when(F.length(octet) == 3, 100 + F.pmod(F.conv(F.substring(draw, k * 4 + 1, F.lit(4)), 16, 10).cast("int"), F.lit(156)))
            .when(F.length(octet) == 2, 10 + F.pmod(F.conv(F.substring(draw, k * 4 + 1, F.lit(4)), 16, 10).cast("int"), F.lit(90)))
            .otherwise(F.pmod(F.conv(F.substring(draw, k * 4 + 1, F.lit(4)), 16, 10).cast("int"), F.lit(10)))
            .cast("string")
        ),
    )
    local = F.substring_index(entity, "@", 1)
    host = F.concat(_letters(F.lit("aaaaaaaa"), F.reverse(draw)), F.lit(".example.com"))
    prefix = F.regexp_extract(entity, r"^(\+\d{1,3}[ .-]|\+|AKIA|ASIA|[A-Z]{2}(?=\d))?", 1)
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").when(entity.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    card = F.concat(F.substring(_letters(entity, draw), F.lit(1), F.length(entity) - 1), F.lit("0"))
    card = F.concat(F.substring(card, F.lit(1), F.length(card) - 1), F.pmod(-_check_sum(card), F.lit(10)).cast("string"))
    return (
        F.when(kind == "card", card)
        .when(kind == "email", F.concat(_letters(local, draw), F.lit("@"), host))
        .when(kind == "secret", _letters(entity, draw, small="abcdef"))
        .when(kind == "ip", F.array_join(octets, "."))
        .when(kind == "given", _given_name(script, gender, draw, rounds))
        .otherwise(F.concat(prefix, _letters(F.substring(entity, F.length(prefix) + 1, F.length(entity)), draw)))
    )


def find_entities(docs: DataFrame) -> DataFrame:
    """Each entity in ``docs`` (``id``, ``version``, ``text``, ``found``) with its ``kind`` and ``gender``.

    ``place`` numbers the mentions of a text. A name is one mention with an entity per word,
    numbered by ``part``; ``lead`` and ``tail`` are the characters around the word that stay. The
    last word is the surname, a single letter an initial, and the others are given names. A name's
    gender comes from the title before it, or else from the given name. Numbers in one piece that
    can't be card numbers, by their check digit, are of the kind ``number`` and stay.
    """
    found = docs.withColumn("between", F.split("text", ANY, -1)).drop("text").distinct()
    each = found.select("id", "version", "between", F.posexplode("found").alias("place", "mention"))
    mention, is_name = F.col("mention"), F.col("type") == "name"
    title = F.element_at("between", F.col("place") + 1)
    gender = F.when(title.rlike(rf"(?:^|[^\p{{L}}])(?:{'|'.join(MALE_TITLES)})\.? $"), "male").when(title.rlike(rf"(?:^|[^\p{{L}}])(?:{'|'.join(FEMALE_TITLES)})\.? $"), "female")
    known = {gender: [name for (_, g), names in GIVEN_NAMES.items() if g == gender for name in names] for gender in ("male", "female")}
    given_name = F.regexp_extract(mention, NAME_PART, 0)
    by_name = F.when(given_name.isin(known["male"]), "male").when(given_name.isin(known["female"]) | given_name.rlike("[aeаяαη]$"), "female").otherwise("male")
    gender = F.coalesce(gender, by_name)
    each = each.withColumn("type", _kind(mention)).select(
        "id",
        "version",
        "place",
        "type",
        F.when(is_name, gender).otherwise("").alias("gender"),
        F.when(is_name, F.split(mention, NAME_PART, -1)).otherwise(F.array(F.lit(""), F.lit(""))).alias("around"),
        F.when(is_name, F.size(F.regexp_extract_all(F.substring_index(mention, " ", -1), F.lit(NAME_PART), F.lit(0)))).otherwise(1).alias("n_last"),
        F.when(is_name, F.regexp_extract_all(mention, F.lit(NAME_PART), F.lit(0))).otherwise(F.array(mention)).alias("parts"),
    )
    each = each.select("*", F.posexplode("parts").alias("part", "entity"))
    is_last = F.col("part") == F.size("parts") - 1
    kind = F.when(F.length("entity") == 1, "initial").when(F.col("part") < F.size("parts") - F.col("n_last"), "given").otherwise("name")
    return each.select(
        "id",
        "version",
        "place",
        "part",
        "entity",
        F.when(is_name, kind).otherwise(F.col("type")).alias("kind"),
        "gender",
        F.element_at("around", F.col("part") + 1).alias("lead"),
        F.when(is_last, F.element_at("around", -1)).otherwise("").alias("tail"),
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``gender``, ``entity`` and its ``surrogate`` for distinct entities.

    Emails that differ in case only are one entity. A surrogate that equals another entity's, or
    an entity of the data, is drawn again until none is left. Surnames get one letter more for
    every ten draws, and given names more syllables, so that neither can run out. Initials are
    exchanged among the letters of their alphabet.
    """
    entities = stored(entities.select("kind", F.when(F.col("kind") == "given", F.col("gender")).otherwise("").alias("gender"), "entity").distinct(), "entities")
    canonical = F.when(F.col("kind") == "email", F.lower("entity")).otherwise(F.col("entity"))
    waiting = entities.select("kind", "gender", canonical.alias("entity")).distinct()
    taken, rounds = None, 0
    done: list[DataFrame] = []
    while True:
        draw = F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", F.lit(str(rounds))), 256)
        longer = F.when(F.col("kind") == "name", F.concat("entity", F.lit("a" * (rounds // 10)))).otherwise(F.col("entity"))
        surrogate = _surrogate(F.col("kind"), longer, F.col("gender"), draw, rounds)
        surrogate = F.when(F.col("kind") == "initial", _initial(F.col("entity"), key)).otherwise(surrogate)
        drawn = stored(waiting.withColumn("surrogate", surrogate), "drawn")
        winners = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("entity", "gender")).alias("first")).select("kind", "surrogate", "first.*")
        free = winners.join(entities.select(F.col("entity").alias("surrogate")).distinct(), "surrogate", "left_anti")
        if taken is not None:
            free = free.join(taken, ["kind", "surrogate"], "left_anti")
        good = drawn.where("kind = 'initial'").unionByName(drawn.where("kind != 'initial'").join(free, ["kind", "surrogate", "entity", "gender"], "left_semi"))
        good = stored(good, "surrogates")
        done.append(good)
        waiting = stored(drawn.join(good, ["kind", "gender", "entity"], "left_anti").drop("surrogate"), "clashes")
        if waiting.isEmpty():
            break
        taken, rounds = reduce(DataFrame.unionByName, done).select("kind", "surrogate"), rounds + 1
    every = reduce(DataFrame.unionByName, done).withColumnRenamed("entity", "canonical")
    named = entities.withColumn("canonical", canonical)
    return named.join(every, ["kind", "gender", "canonical"]).drop("canonical")


def _repeated_names(part: Column, names: Column) -> Column:
    """A part of a text with the words that are keys of ``names`` replaced by their values."""
    words = F.concat(F.regexp_extract_all(part, F.lit(NAME_PART), F.lit(0)), F.array(F.lit("")))
    return F.array_join(F.zip_with(F.split(part, NAME_PART, -1), words, lambda gap, word: F.concat(gap, F.coalesce(names[word], word))), "")


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col``, and ``n_entities``, the entities replaced.

    Each word of a name counts as an entity. Words of a name that follows a title are replaced in
    the whole document where they are spelled the same, also where they mean something else.

    The texts are searched once. Documents without an entity are passed on as they are, and only
    the others meet their surrogates. The key is part of the query plan, so keep event logs as safe as the key.

    All columns of ``docs`` are kept; one that is called ``n_entities`` is replaced. Text outside the
    entities stays as it is. A null text stays null and has no entity. Null ids and repeated
    rows are allowed, and an empty input gives an empty result.
    """
    text = F.col(text_col).cast("string")
    found = F.when(text.rlike(SIGN), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    keyed = docs.select(F.col(id_col).cast("string").alias("id"), F.xxhash64(text).alias("version"), F.struct(*docs.columns).alias("doc"), found.alias("found"))
    keyed = stored(keyed, "searched")
    plain, keyed = keyed.where("coalesce(size(found), 0) < 1"), keyed.where("size(found) > 0")
    mentions = stored(find_entities(keyed.select("id", "version", F.col("doc")[text_col].cast("string").alias("text"), "found")), "mentions")
    surrogates = assign_surrogates(mentions.where("kind != 'number'"), key).withColumnRenamed("gender", "of_gender")
    named = mentions.withColumn("of_gender", F.when(F.col("kind") == "given", F.col("gender")).otherwise("")).join(surrogates, ["kind", "of_gender", "entity"], "left")
    named = named.withColumn("surrogate", F.coalesce("surrogate", "entity"))
    is_word = F.col("kind").isin("name", "given")
    by_place = named.groupBy("id", "version", "place").agg(
        F.sort_array(F.collect_list(F.struct("part", F.concat("lead", "surrogate", "tail").alias("new")))).alias("parts"),
        F.count_if(F.col("kind") != "number").alias("n_parts"),
        F.collect_list(F.when(is_word, F.struct("entity", (F.col("kind") == "given").alias("given"), "surrogate"))).alias("words"),
    )
    by_text = by_place.groupBy(F.col("id").alias("of_id"), F.col("version").alias("of_version")).agg(
        F.sort_array(F.collect_list(F.struct("place", F.array_join("parts.new", "").alias("surrogate")))).alias("new"),
        F.sum("n_parts").cast("int").alias("n_found"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("words")))).alias("words"),
    )
    first = F.filter("words", lambda word, k: (k == 0) | (F.get("words", k - 1)["entity"] != word["entity"]))
    names = F.map_from_entries(F.transform(first, lambda word: F.struct(word["entity"], word["surrogate"])))
    by_text = stored(by_text.withColumn("names", names).drop("words"), "replacements")
    joined = keyed.join(by_text, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version")))

    old, has_names = F.col("doc")[text_col].cast("string"), F.size("names") > 0
    between = F.split(old, ANY, -1)
    renamed = F.when(has_names, F.transform(between, lambda part: _repeated_names(part, F.col("names")))).otherwise(between)
    parts = F.zip_with(renamed, F.col("new"), lambda part, new: F.concat(part, F.coalesce(new["surrogate"], F.lit(""))))
    again = F.flatten(F.transform(between, lambda part: F.regexp_extract_all(part, F.lit(NAME_PART), F.lit(0))))
    n_again = F.when(has_names, F.size(F.filter(again, lambda word: F.map_contains_key("names", word)))).otherwise(0)

    def columns(new_text: Column) -> list[Column]:
        return [new_text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_entities"]

    changed = joined.select(*columns(F.array_join(parts, "")), (F.col("n_found") + n_again).alias("n_entities"))
    return plain.select(*columns(old), F.lit(0).alias("n_entities")).unionByName(changed)
