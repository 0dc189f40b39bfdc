"""Replace personal data in documents by keyed surrogates of the same kind.

Detected: e-mail addresses, phone numbers, IP addresses, US social security numbers, card
and bank account numbers (IBAN) with valid check digits, access tokens, and names after a form of
address with their further mentions in the same document, in full or by the last word. A
surrogate is derived from a secret key and the value, so the same value gets the same
surrogate everywhere (coreference), a surname also apart from its given name. It keeps the
value's format: digits stay digits, punctuation stays in place, check digits stay valid, a
name keeps its gender and script.

Two values could draw the same surrogate, or a surrogate could equal a value that really
occurs. Spark compares the surrogates of all distinct values in the corpus with each
other and with the values, and redraws those that clash. The few redrawn values are
joined back to the texts that hold them.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import BROADCAST_BYTES, durable, prepare_workers, table

KEY = b"roadwatch-surrogates"  # give your own secret key in production

# Forms of address by gender; the name follows in capitals.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Госпожа"],
    "m": ["Mr", "Herr", "M", "Monsieur", "Señor", "Sr", "Господин"],
}
# Given names by script and gender, and syllables for surnames.
GIVEN = {
    ("latin", "f"): ["Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nina", "Sara", "Vera"],
    ("latin", "m"): ["Adam", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Simon"],
    ("cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fel", "gar", "hol", "kin", "lam", "mar", "nor", "pel", "ros", "ster", "tan", "vel", "wen", "zim"],
    "cyrillic": ["ба", "вол", "гор", "дем", "кар", "лев", "мар", "нов", "пет", "ров", "сид", "тар"],
}

PATIENCE = 3  # redrawn surrogates that keep the length of their value

_TITLE = "|".join(t for group in TITLES.values() for t in group)
# Each kind of pattern runs only where a cheaper test finds a reason to.
NUMBER_RUN = re.compile(r"[\d+(][\d .()+-]{5,}\d")
NUMBER = re.compile(
    r"(?<![\w.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\w]|\.\d)"
    r"|(?P<phone>(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-]))"
    r"|(?<![\w-])(?P<ssn>(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4})(?![\w-])"
    r"|(?<![\w-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])"
)
IBAN = re.compile(r"(?<!\w)(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)")
IPV6 = re.compile(r"(?<![\w:])(?P<ipv6>(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4})(?![\w:])")
EMAIL = re.compile(r"(?<![\w.+-])(?P<email>[\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24})")
HEX = re.compile(r"(?<!\w)(?P<token>(?=[a-f]*\d)[0-9a-f]{32,}|(?=[A-F]*\d)[0-9A-F]{32,})(?!\w)")
MARKED = re.compile(r"(?<!\w)(?P<token>(?:ghp_|sk-|AKIA)[A-Za-z0-9_-]{16,})(?!\w)")
NAME = re.compile(rf"(?<!\w)(?P<title>{_TITLE})\.? (?P<name>[^\W\d_a-zа-я][^\W\d_]+(?: [^\W\d_a-zа-я][^\W\d_]+)?)")
TITLE_STARTS = tuple(t + end for group in TITLES.values() for t in group for end in (" ", ". ") if len(t) > 1 or end == ". ")
# Country codes have one to three digits; no code is the start of another.
COUNTRY = re.compile(r"\+([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
DIGIT = re.compile(r"[0-9]")
LONG_HEX = re.compile(r"[0-9][0-9a-fA-F]{15}")


def _matches(text: str) -> Iterator[re.Match]:
    if "@" in text:
        yield from EMAIL.finditer(text)
    if DIGIT.search(text):
        for run in NUMBER_RUN.finditer(text):
            yield from NUMBER.finditer(text, run.start(), run.end() + 1)
        yield from IBAN.finditer(text)
        if "::" in text or text.count(":") > 6:
            yield from IPV6.finditer(text)
        if LONG_HEX.search(text):
            yield from HEX.finditer(text)
    if "ghp_" in text or "sk-" in text or "AKIA" in text:
        yield from MARKED.finditer(text)
    if any(t in text for t in TITLE_STARTS):
        yield from NAME.finditer(text)


def _mentions(text: str, names: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """The places where names already found stand without a form of address."""
    if not names:
        return []
    kinds: dict[str, str] = {}
    for _, _, kind, value in names:
        kinds.setdefault(value, kind)
    for _, _, kind, value in names:
        kinds.setdefault(value.split(" ")[-1], kind)
    longest_first = "|".join(map(re.escape, sorted(kinds, key=len, reverse=True)))
    known = {start for start, *_ in names}
    places = re.finditer(rf"(?<!\w)(?:{longest_first})(?!\w)", text)
    return [(m.start(), -m.end(), kinds[m[0]], m[0]) for m in places if m.start() not in known]


def entities(text: str | None) -> list[tuple[str, str, int, int]]:
    """(kind, value, start, end) of each entity in a text, in order and without overlap."""
    found = []
    for m in _matches(text or ""):
        kind = m.lastgroup
        value = m[kind]
        if kind == "ip" and any(int(x) > 255 for x in value.split(".")):
            continue
        if kind == "card" and _luhn(re.sub(r"\D", "", value)):  # some other long number
            continue
        if kind == "iban" and _mod97(value) != 1 or kind == "ipv6" and not _is_ipv6(value):
            continue
        if kind == "name":
            kind = "name_f" if m["title"] in TITLES["f"] else "name_m"
        found.append((m.end() - len(value), -m.end(), kind, value))
    found += _mentions(text or "", [f for f in found if f[2].startswith("name")])
    out, covered = [], 0
    for start, end, kind, value in sorted(found):
        if start >= covered:
            out.append((kind, value, start, -end))
            covered = -end
    return out


def parts(kind: str, value: str) -> list[tuple[str, str]]:
    """What gets a surrogate of its own: given name and surname of a name, so that a person
    stays the same where only the surname is repeated; else the whole value."""
    if not kind.startswith("name"):
        return [(kind, value)]
    *given, surname = value.split(" ")
    return [(kind.replace("name", "given"), g) for g in given] + [("surname", surname)]


def canonical(kind: str, value: str) -> str:
    """One spelling for all ways to write the same value."""
    if kind in ("phone", "card"):
        return "+" * value.startswith("+") + re.sub(r"\D", "", value)
    if kind == "iban":
        return value.replace(" ", "")
    return value.lower() if kind in ("email", "ipv6") else value


def _draw(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    block = 0
    while True:
        yield from hmac.digest(key, f"{kind}|{attempt}|{block}|{value}".encode("utf-8", "replace"), hashlib.sha256)
        block += 1


def _alike(value: str, draw: Iterator[int], hexadecimal: bool = False) -> str:
    """``value`` with every letter and digit replaced by one of its class."""
    out = []
    for c in value:
        if c.isdigit():
            out.append(str(next(draw) % 10))
        elif c.isalpha():
            letter = chr(97 + next(draw) % (6 if hexadecimal else 26))
            out.append(letter.upper() if c.isupper() else letter)
        else:
            out.append(c)
    return "".join(out)


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _mod97(iban: str) -> int:
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _is_ipv6(value: str) -> bool:
    """Whether this is an address of three groups or more (``a::b`` also occurs in code)."""
    try:
        return bool(ipaddress.IPv6Address(value)) and sum(map(bool, value.split(":"))) > 2
    except ValueError:
        return False


def surrogate(kind: str, value: str, attempt: int = 0, key: bytes = KEY) -> str:
    """The replacement of one of the ``parts``. Other attempts give other replacements. After
    ``PATIENCE`` of them a short number or address also grows, as its form may have no
    value left that is free."""
    draw = _draw(key, kind, canonical(kind, value), attempt)
    grown = max(0, attempt - PATIENCE)
    if kind == "email":
        local, _, domain = value.lower().rpartition("@")
        names, _, top = domain.rpartition(".")
        return f"{_alike(local + 'x' * grown, draw)}@{_alike(names, _draw(key, 'domain', names, 0))}.{top}"
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    if kind == "ipv6":
        return _alike(value, draw, hexadecimal=True)
    if kind == "ssn":
        return f"{100 + next(draw) % 566}-{1 + next(draw) % 99:02}-{1 + next(draw) % 9999:04}"
    if kind == "iban":
        plain = canonical(kind, value)
        body = _alike(plain[4:], draw)
        fill = iter(f"{plain[:2]}{98 - _mod97(plain[:2] + '00' + body):02}{body}")
        return "".join(c if c == " " else next(fill) for c in value)
    if kind in ("phone", "card"):
        digits = canonical(kind, value).removeprefix("+")
        country = COUNTRY.match(canonical(kind, value))
        kept = len(country[1]) if country else 0
        new = digits[:kept] + "".join(str(next(draw) % 10) for _ in digits[kept:])
        if kind == "card":
            new = next(x for d in "0123456789" if _luhn(x := new[:-1] + d) == 0)
        fill = iter(new)
        more = "".join(str(next(draw) % 10) for _ in range(grown)) if kind == "phone" else ""
        return "".join(next(fill) if c.isdigit() else c for c in value) + more
    if kind == "token":
        prefix = re.match(r"ghp_|sk-|AKIA|", value)[0]
        return prefix + _alike(value[len(prefix) :], draw, hexadecimal=not prefix)
    script = "cyrillic" if re.search(r"[а-яА-Я]", value) else "latin"
    syllables = SYLLABLES[script]
    if kind == "surname":
        return "".join(syllables[next(draw) % len(syllables)] for _ in range(3 + attempt)).capitalize()
    given = GIVEN[script, kind[-1]]
    return "".join(given[next(draw) % len(given)] for _ in range(1 + attempt)).capitalize()


def replaced(text: str | None, attempts: dict[tuple[str, str], int], key: bytes = KEY) -> str | None:
    """The text with every entity replaced; ``attempts`` holds the redrawn values."""
    out, at = [], 0
    for kind, value, start, end in entities(text):
        new = [surrogate(k, v, attempts.get((k, canonical(k, v)), 0), key) for k, v in parts(kind, value)]
        out += [text[at:start], " ".join(new)]
        at = end
    return text if not out else "".join(out) + text[at:]


ENTITY_TYPE = "array<struct<kind:string,value:string,shown:string>>"


def redrawn_values(docs: DataFrame, key: bytes = KEY) -> DataFrame:
    """``text_key, kind, value, attempt`` for the values whose first surrogate clashes, with
    a hash of each text that holds them."""

    @F.pandas_udf(ENTITY_TYPE)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([list({(k, canonical(k, v), v) for kind, value, *_ in entities(t) for k, v in parts(kind, value)}) for t in texts])

    @F.pandas_udf("string")
    def drawn(kind: pd.Series, shown: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([canonical(k, surrogate(k, v, a, key)) for k, v, a in zip(kind, shown, attempt)], dtype=object)

    inside = durable(docs.select(F.xxhash64("text").alias("text_key"), F.explode(found("text")).alias("e")).select("text_key", "e.*"))
    values = inside.groupBy("kind", "value").agg(F.min("shown").alias("shown")).withColumn("attempt", F.lit(0))
    real = values.select(F.col("kind").alias("k"), F.col("value").alias("v"))
    now = durable(values.withColumn("drawn", drawn("kind", "shown", "attempt")))
    while True:
        # of the values that drew the same surrogate the smallest keeps it
        keeps = now.groupBy("kind", "drawn").agg(F.min("value").alias("keeper"))
        taken = now.join(keeps.where("keeper is not null"), ["kind", "drawn"]).where("value <> keeper").select("kind", "value")
        # given names are few and say nothing without the surname
        occurs = now.where("kind not like 'given%'").join(real, F.expr("kind = k and drawn = v"), "left_semi").select("kind", "value")
        clash = durable(taken.union(occurs).distinct())
        if clash.isEmpty():
            break
        again = now.join(clash, ["kind", "value"], "left_semi").withColumn("attempt", F.col("attempt") + 1)
        now = durable(
            now.join(clash, ["kind", "value"], "left_anti").unionByName(again.withColumn("drawn", drawn("kind", "shown", "attempt")))
        )
    return inside.join(now.where("attempt > 0").select("kind", "value", "attempt"), ["kind", "value"]).select(
        "text_key", "kind", "value", "attempt"
    ).distinct()


def with_surrogates(docs: DataFrame, key: bytes = KEY) -> DataFrame:
    """``docs`` with the entities in ``text`` replaced; all columns and rows stay.

    A null or empty text stays as it is. Equal values get equal surrogates in all rows,
    different values different ones.
    """
    prepare_workers(docs.sparkSession)
    redrawn = durable(
        redrawn_values(docs, key).groupBy("text_key").agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("redrawn"))
    )

    @F.pandas_udf("string")
    def rewrite(texts: pd.Series, redrawn: pd.Series) -> pd.Series:
        return pd.Series(
            [replaced(t, {} if r is None else {(x["kind"], x["value"]): x["attempt"] for x in r}, key) for t, r in zip(texts, redrawn)],
            dtype=object,
        )

    count, size = redrawn.agg(F.count("*"), F.sum(F.size("redrawn"))).first()
    if not count:
        nothing = F.lit(None).cast("array<struct<kind:string,value:string,attempt:int>>")
        return docs.withColumn("text", rewrite("text", nothing))
    if size * 200 <= BROADCAST_BYTES:
        redrawn = F.broadcast(redrawn)
    joined = docs.join(redrawn, F.xxhash64(docs["text"]) == redrawn["text_key"], "left")
    return joined.select(*[rewrite(docs["text"], redrawn["redrawn"]).alias(c) if c == "text" else docs[c] for c in docs.columns])


def surrogates_job(spark, data_dir) -> DataFrame:
    """Every document with its personal data replaced."""
    return with_surrogates(table(spark, data_dir, "documents"))
