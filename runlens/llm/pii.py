"""Replace personal data in texts by surrogates of the same kind.

Mail and network addresses, phone and card numbers, access keys and people's names are
found by pattern; a name found once in a text is replaced wherever the text mentions it.
Every distinct value gets one surrogate, derived from a secret key and
shaped like it: digits stay digits, letters keep case and script, names keep their
gender. A surrogate that another value already has, or that is itself a value in the
texts, is drawn again. So equal values stay equal and different ones different across
the whole collection.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.given_names import KNOWN_NAMES
from runlens.llm.storage import stored

# Surrogates for given names, by script and gender.
GIVEN_NAMES = {
    "latin_f": "Alice Barbara Catherine Charlotte Dorothy Elizabeth Emily Helga Ingrid Isabelle Margaret Patricia Sophie Ursula".split(),
    "latin_m": "Andrew Charles Christopher Edward Frederick George Gustav Jacques James Michael Philippe Richard Thomas William".split(),
    "cyrillic_f": "Анна Галина Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "cyrillic_m": "Александр Алексей Борис Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
}
TITLES = "Mr. Mrs. Ms. Miss Dr. Prof. Herr Frau Monsieur Madame Señor Señora Господин Госпожа".split()
# Syllables of made-up surnames.
SYLLABLES = {"latin": "bar den fel gor hal ker lin mor nel per ros sim tor van wel zan".split(),
             "cyrillic": "бар ден фел гор хал кер лин мор нел пер рос сим тор ван вел зан".split()}

# Names by which people are found. Surrogates are among them, so they would be found too.
_ALL_NAMES = {kind: sorted({*KNOWN_NAMES[kind], *names}) for kind, names in GIVEN_NAMES.items()}
# Title-cased text puts these after a name; they are never taken as surnames.
NO_SURNAMES = ("A An And Are As At But By For From Had Has He Her His I If In Is It Of On Or She That The Their They This To Was We When Who Will With You "
               "Am Auf Das Dem Den Der Die Ein Eine Er Es Für Hat Ich Im Ist Mit Sie Und Von War Wir Zu "
               "Au Aux Ce De Des Du Elle En Est Et Il La Le Les Ou Par Pour Que Qui Sur Un Une El Los Las Por Con Del Una "
               "В Во И На Не Но Он Она Они От По С Что Это Я").split()


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words that tries each letter once, however many words there are."""
    heads: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        heads.setdefault(word[:1], []).append(word[1:])
    end = heads.pop("", None)
    parts = "|".join(re.escape(head) + _any_of(rest) for head, rest in heads.items())
    return "" if not parts else f"(?:{parts}){'?' if end else ''}" if end or len(heads) > 1 else parts


# Each pattern starts only where its kind of value can start and never tries a stretch twice,
# so the time stays in proportion to the text, however long a word is.
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "address": r"(?<![\p{N}.])\p{N}{1,3}(?:\.\p{N}{1,3}){3}(?!\.?\p{N})",
    "phone": r"\+\p{N}{1,3}[ .-]?\(?\p{N}{2,4}\)?[ .-]?\p{N}{3,4}[ .-]?\p{N}{3,4}(?!\p{N})"
             r"|(?<![\p{L}\p{N}])\(?\p{N}{3}\)?[ .-]\p{N}{3}[ .-]\p{N}{4}(?!\p{N})",
    "card": r"(?<![\p{L}\p{N}])\p{N}{4}(?:[ -]?\p{N}{4}){3}(?![\p{L}\p{N}])",
    "key": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])",
}
_NO_OTHER = r"(?![\p{L}\p{N}._%+-]*+@|[0-9a-fA-F]{32})"
# A capitalized word with inner capitals, accents and apostrophes, but without a possessive 's.
# Both parts of a hyphenated name are words, so each is known again when it stands alone.
WORD = (rf"(?<![\p{{L}}\p{{M}}])\p{{Lu}}(?:(?<=[DLMNO])['’](?=\p{{L}}{{2}}){_NO_OTHER})?+\p{{L}}*+"
        rf"(?:(?:\p{{M}}++|['’](?=\p{{Lu}}\p{{L}})){_NO_OTHER}\p{{L}}*+)*+(?<!(?<!\p{{L}})\p{{L}})")
_PARTS = f"(?:-{WORD}){{0,3}}+"
_GIVEN = rf"(?<![\p{{L}}\p{{M}}])(?=\p{{Lu}}){_any_of([name for names in _ALL_NAMES.values() for name in names])}(?![\p{{L}}\p{{M}}]){_PARTS}"
_SURNAME = (rf"(?:\p{{Lu}}\. ?){{0,3}}+(?:(?:van|von|de|del|della|di|da|dos|du|la|le|bin|ibn|ben|ter|ten) (?:(?:der|den|dem|la|los|las) )?+)?+(?:[ae]l-)?+"
            rf"{_NO_OTHER}(?!{_any_of(NO_SURNAMES)}(?!['’\p{{L}}\p{{M}}])){WORD}{_PARTS}")
_TITLE = rf"(?<=(?<!\p{{L}})(?:{'|'.join(t.replace('.', '[.]?') for t in TITLES)}) )"
# People are found by a title or a given name before the surname; two surnames may follow.
PERSON = rf"(?<= )(?=\p{{Lu}}|(?:v[ao]n|d[aeiou]s?|del(?:la)?|l[ae]|[bi][ib]n|ben|te[rn]) |[ae]l-){_TITLE}(?:{_GIVEN} ){{0,3}}{_SURNAME}(?: {_SURNAME})?+|{_GIVEN}(?: {_GIVEN}){{0,3}}(?: {_SURNAME}){{1,2}}"
# What a text is searched for, and the pieces in which it is replaced: a person's names one by one.
FOUND = "|".join([*PATTERNS.values(), PERSON])
PIECES = "|".join([*PATTERNS.values(), WORD])


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECES), F.lit(0))


def _plain(value: Column) -> Column:
    """Both signs for an apostrophe are one, so O'Brien stays the same person."""
    return F.translate(value, "’", "'")


def _kind(value: Column) -> Column:
    """Which kind of value a found string is, by its characters alone."""
    names = [(value.isin(names), kind) for kind, names in _ALL_NAMES.items()]
    kinds = [(F.contains(value, F.lit("@")), "mail"), (F.regexp_like(value, F.lit(r"^\p{N}{1,3}(\.\p{N}{1,3}){3}$")), "address"),
             *names, (F.regexp_like(value, F.lit(r"^[\p{IsCyrillic}\p{M}']+$")), "cyrillic"), (F.regexp_like(value, F.lit(r"^[\p{L}\p{M}']+$"))
                                                                                      & ~F.regexp_like(value, F.lit("^[0-9a-fA-F]{32,}$")), "latin")]
    out = F.lit("characters")
    for test, kind in reversed(kinds):
        out = F.when(test, kind).otherwise(out)
    return out


def _draw(value: Column, key: str, attempt: int) -> Column:
    """128 hexadecimal digits that only the key's holder can derive from a value."""
    return F.concat(*[F.sha2(F.concat(F.lit(f"{key}\0{attempt}\0{half}\0"), value), 256) for half in (0, 1)])


def _pick(draw: Column, options: list[str], turn: int) -> Column:
    number = F.conv(F.substring(draw, 1 + 7 * turn, 7), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _same_shape(value: Column, draw: Column, attempt: int) -> Column:
    """Each digit and letter replaced within its class; signs, a leading country code and a mail address's last part stay.

    A value drawn again grows, mail addresses at once and numbers from the fourth time on, so short values never run out.
    """
    value = F.when(F.contains(value, F.lit("@")), F.concat(F.lit("a" * attempt), value)).otherwise(
        F.concat(value, F.lit("0" * max(0, attempt - 3))))
    kept = F.when(F.contains(value, F.lit("@")), F.length(F.substring_index(value, ".", -1)) + 1).otherwise(0)
    code = F.length(F.regexp_extract(value, r"^\+\p{N}{1,3}(?=[ .(-])", 0))
    size = F.char_length(value)
    hexadecimal = F.regexp_like(value, F.lit("^[0-9a-fA-F]{32,}$"))

    def char(c: Column, i: Column) -> Column:
        digit = F.substring(F.translate(draw, "abcdef", "012345"), i % 128 + 1, F.lit(1))
        number = F.conv(F.concat(F.substring(draw, i % 128 + 1, F.lit(1)), F.substring(draw, (i + 64) % 128 + 1, F.lit(1))), 16, 10).cast("int")
        letter = F.when(hexadecimal, F.translate(F.substring(draw, i % 128 + 1, F.lit(1)), "0123456789", "abcdefabcd")).otherwise(
            F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), number % 26 + 1, F.lit(1)))
        return (F.when((i >= size - kept) | (i < code), c).when(F.regexp_like(c, F.lit(r"\p{N}")), digit)
                .when(F.regexp_like(c, F.lit(r"\p{Lu}")), F.upper(letter)).when(F.regexp_like(c, F.lit(r"\p{L}")), letter).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), char), "")


def _surrogate(value: Column, kind: Column, key: str, attempt: int) -> Column:
    draw = _draw(value, key, attempt)
    out = _same_shape(value, draw, attempt)
    for name, options in GIVEN_NAMES.items():  # a name drawn again becomes a joined name, like Annamaria
        out = F.when(kind == name, F.initcap(F.concat(*[_pick(draw, options, i) for i in range(min(attempt, 8) + 1)]))).otherwise(out)
    for script, parts in SYLLABLES.items():
        out = F.when(kind == script, F.initcap(F.concat(*[_pick(draw, parts, i) for i in range(min(attempt, 8) + 3)]))).otherwise(out)
    octets = F.array_join(F.array(*[F.conv(F.substring(draw, 1 + 7 * i, 7), 16, 10).cast("int") % 254 + 1
                                      for i in range(4 + min(max(0, attempt - 3), 12))]), ".")
    return F.when(kind == "address", octets).otherwise(out)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for distinct strings ``value``: no two share a surrogate, and none is a value itself."""
    values = stored(values.select("value", _kind(F.col("value")).alias("kind")), "values")
    done, waiting, attempt = None, values, 0
    while not waiting.isEmpty():
        drawn = stored(waiting.withColumn("surrogate", _surrogate(F.col("value"), F.col("kind"), key, attempt)), "drawn")
        taken = values.select(F.col("value").alias("surrogate"))
        if done is not None:
            taken = taken.unionByName(done.select("surrogate"))
        first = drawn.groupBy("surrogate").agg(F.min("value").alias("value")).join(taken, "surrogate", "left_anti")
        won = stored(first.select("value", "surrogate"), "surrogates")
        done = won if done is None else done.unionByName(won)
        waiting, attempt = stored(drawn.join(won, "value", "left_anti").select("value", "kind"), "values"), attempt + 1
    return done if done is not None else values.select("value", F.col("value").alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of values replaced in ``n_replaced``.

    The same ``key`` gives the same surrogates as long as the collection's values are the same. Null
    texts stay null, texts without personal data stay as they are. A column ``n_replaced`` is replaced.
    """
    docs = docs.drop("n_replaced").withColumn("_text", F.xxhash64("text"))
    spans = F.regexp_extract_all("text", F.lit(FOUND), F.lit(0))
    found = stored(docs.select("_text", F.explode(F.array_distinct(F.flatten(F.transform(spans, _pieces)))).alias("value"))
                   .select("_text", _plain(F.col("value")).alias("value")).distinct(), "found")
    surrogates = assign_surrogates(found.select("value").distinct(), key)
    # The values of one text, so as many as one text can hold. Texts that repeat share a row.
    maps = stored(found.join(surrogates, "value").groupBy("_text").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_new")), "replacements")
    # Every later mention of a found name is a piece of its own and in the text's map.
    pieces, between = _pieces(F.col("text")), F.split("text", PIECES, -1)
    new = F.col("_new")
    text = F.array_join(F.flatten(F.zip_with(between, pieces, lambda a, v: F.array(a, F.coalesce(new[_plain(v)], v, F.lit(""))))), "")
    replaced = F.size(F.filter(pieces, lambda v: new[_plain(v)].isNotNull()))
    # The replacements grow with the texts, so they are joined by sorting at every size, never broadcast.
    return docs.join(maps.hint("merge"), "_text", "left").select(
        *[F.when(F.col("_new").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col(c)
          for c in docs.columns if c != "_text"],
        F.when(F.col("_new").isNull(), 0).otherwise(replaced).cast("long").alias("n_replaced"))
