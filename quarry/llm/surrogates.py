"""Replace personal data and secrets in texts with keyed surrogates of the same kind and format."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_columns, stored, text_runs

KEY = "surrogates"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Dra|г-жа|Госпожа"
_MALE = "Mr|Herr|Monsieur|Señor|Sr|г-н|Господин"
_NEUTRAL = "Mx|Dr|Doctor|Doktor|Prof|Professor|Rev|Reverend|Доктор|Профессор"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_UPPER = f"[{''.join(c for c in map(chr, range(0x2000)) if c.isupper())}]"
_NAME = rf"{_UPPER}[^\W\d_]*(?:[-'’](?!s\b)[^\W\d_]+)*"
_PARTICLE = "(?:van|von|vom|der|den|de|del|della|da|dos|di|du|la|le|ter|ten|zu|zur|bin|ibn|al|el|y) "
_ROLE = "President|Speaker|Chairman|Chair|Minister|Secretary|Ambassador|Präsident|Präsidentin"
# Capitalised words that end a name, as in "Mr. Smith Jr.".
_NO_NAME = ("Jr|Sr|II|III|IV|PhD|MD|Esq|A|An|The|This|That|These|Those|I|You|He|She|It|We|They|Me|Him|Her|Us|Them|My|Your|His|Its|Our|Their|And|Or|But|"
            "If|In|On|At|By|To|Of|For|From|With|As|Is|Was|Are|Were|Has|Had|Have|Do|Did|Does|Not|No|So|Then|There|When|Who|"
            "What|Where|Why|How|Out|After|Before")

# Each kind of entity by the group that holds its value.
_ENTITY = re.compile(
    r"(?P<email>[\w.%+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\d-])(?:[01][ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-]|[2-9]\d\d )\d{3}[ .-]\d{4}(?![\d-])"
    r"|(?<![\w.-])(?=(?:\D{0,2}\d){10})(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}[ -])\d{3,4}[ -]?\d{3,4}(?![\d-])"
    r"|(?<![\w.-])0[1-9](?:[ .]\d\d){4}(?![\d-]))"
    r"|(?<![\w.])(?P<card>\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7})(?!\w)"
    r"|(?<![\w-])(?P<national>\d{3}-\d{2}-\d{4})(?![\w-])"
    rf"|(?<![\w.])(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\d)"
    r"|(?<!\w)(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<!\w)(?P<key>(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_\w{20,}|xox[abp]-[\w-]{10,}|sk-[\w-]{20,})(?![\w-])"
    r"|(?i:(?<![^\W_])(?:password|passwd|pwd|token|secret|api_?key)(?:\\?[\"'])?\s*[=:]\s*(?:\\?[\"'])?)"
    r"(?P<secret>[^\s\"',;]{5,}[^\s\"',;.!?)\\])")
_TITLE = rf"(?:{_FEMALE}|{_MALE}|{_NEUTRAL})\b"
_PART = rf"(?:{_PARTICLE}){{0,3}}(?:{_UPPER}(?:\.| (?={_UPPER}))|(?!{_TITLE}|(?:{_ROLE}|{_NO_NAME})\b){_NAME})"
_TITLED = re.compile(rf"(?<!\w)(?P<titles>{_TITLE}(?:\.?\s(?:{_TITLE}|(?:{_ROLE})\b))*)\.?\s(?P<name>{_PART}(?:(?: |(?<=[. ])-?){_PART})*)")
_GENDER = re.compile(rf"(?P<f>(?:{_FEMALE})\b)|(?:{_MALE})\b")
_WORD = re.compile(rf"(?<![^\W_]){_NAME}")
_SIGNS = re.compile(r"[0-9@=:]")
_SYLLABLES = {
    "latin": "ba be bo da de do fa fe fi ga ka ke la le li lo ma me mi na ne ni pa pe ra re ri ro sa se ta te ti va".split(),
    "cyrillic": "ба бе бо да до га ка ке ла ле ли ма ми на не ни па по ра ре ри ро са се та те ти ва ве".split()}
_ENDING = {("latin", "f"): "na", ("latin", "m"): "ron", ("latin", ""): "sen",
           ("cyrillic", "f"): "на", ("cyrillic", "m"): "рон", ("cyrillic", ""): "ко",
           ("latin", "n"): "lin", ("cyrillic", "n"): "лин"}


def _canonical(kind: str, value: str) -> str:
    """What two mentions of one entity share: writing and spacing may differ."""
    if kind in ("phone", "card", "national"):
        return re.sub(r"\D", "", value)
    if kind == "iban":
        return value.replace(" ", "")
    return value.lower() if kind == "email" or kind.startswith("name") else value


def _people(text: str) -> tuple[dict[int, str], dict[str, str]]:
    """The kinds of name parts by their place after a form of address, and by the word for mentions elsewhere.

    The last full part is the surname, those before it are given names. A part that stands alone is a surname unless
    the text also has it as a given name. An initial is of the kind "initial".
    """
    places, given, surnames, alone = {}, {}, {}, []
    for m in _TITLED.finditer(text):
        gender = _GENDER.search(m["titles"])
        kind = f"name{'n' if gender is None else 'f' if gender['f'] else 'm'}"
        parts = [(p.start(), p[0].lower()) for p in _WORD.finditer(text, *m.span("name"))]
        full = [p for p in parts if len(p[1]) > 1]
        places |= {at: "initial" for at, word in parts if len(word) == 1}
        if len(full) == 1:
            alone.append(full[0][1])
        elif full:
            for at, word in full[:-1]:
                places[at] = kind
                if given.get(word, "namen") == "namen":
                    given[word] = kind
            places[full[-1][0]] = surnames[full[-1][1]] = "name"
    # A form of address without a gender takes it from another mention.
    places = {at: given[_WORD.match(text, at)[0].lower()] if kind == "namen" else kind for at, kind in places.items()}
    return places, dict.fromkeys(alone, "name") | given | surnames


def find_entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, canonical value) of every entity, in order and without overlaps.

    People are found by a form of address, which may also give the gender; given name and surname are entities of
    their own. Every other capitalised mention of these names in the text counts too, even where the word means
    something else, so that no name stays. The value of an initial is the given name it stands for, if the text has it.
    """
    text, found = text or "", []
    if _SIGNS.search(text):
        for m in _ENTITY.finditer(text):
            kind = m.lastgroup if m.lastgroup != "gap" else "card"
            found.append((*m.span(kind), kind, _canonical(kind, m[kind])))
    places, names = _people(text)
    if not places and not names:
        return found
    # Names lie between the other entities; those that hold a name, such as addresses, are replaced as a whole.
    gaps = zip([0, *(e[1] for e in found)], [*(e[0] for e in found), len(text)])
    for start, end in list(gaps):
        after = end
        for m in reversed(list(_WORD.finditer(text, start, end))):
            word = m[0].lower()
            kind = places.get(m.start()) or names.get(word)
            if not kind and len(word) == 1 and after < end and text[m.end():after] in (".", ". ", ".-"):
                kind = "initial"
            if kind == "initial":
                full = next((n for n, k in names.items() if k != "name" and n[0] == word), word)
                kind, word = f"initial{names.get(full, 'namen')[4:]}", full
            if kind:
                found.append((*m.span(), kind, word))
                after = m.start()
    return sorted(found)


class _Stream:
    """Keyed numbers that depend on the entity and the attempt only."""

    def __init__(self, key: str, kind: str, value: str, attempt: int):
        seed = f"{kind}\0{value}\0{attempt}".encode("utf-8", "replace")
        self.data = int.from_bytes(hashlib.shake_256(hashlib.blake2b(seed, key=key.encode()[:64]).digest())
                                   .digest(2 * len(seed) + 64))

    def below(self, n: int) -> int:
        self.data, out = divmod(self.data, n)
        return out


def _shaped(value: str, draw: _Stream) -> str:
    """A letter for each letter of the same case, a digit for each digit; lower-case hex stays hex."""
    letters = "abcdef" if re.fullmatch(r"[0-9a-f]+", value) else "abcdefghijklmnopqrstuvwxyz"
    out = []
    for c in value:
        if c.isdigit():
            out.append(str(draw.below(10)))
        elif c.isalpha():
            new = letters[draw.below(len(letters))]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, key: str = KEY, attempt: int = 0) -> str:
    """The canonical surrogate of a canonical value. Each ``attempt`` gives another one."""
    draw = _Stream(key, kind, value, attempt)
    if kind == "email":
        name, _, host = value.rpartition("@")
        labels = host.split(".")
        top = labels[-1] if labels[-1] in ("com", "org", "net") else "com"
        return ".".join([f"{_shaped(name, draw)}@" + _shaped(labels[0], draw), "example", top])
    if kind == "phone":
        kept = 1 if value[0] == "1" or len(value) < 10 else 2
        return value[:kept] + str(2 + draw.below(8)) + "".join(str(draw.below(10)) for _ in value[kept + 1:])
    if kind == "card":
        new = value[0] + "".join(str(draw.below(10)) for _ in value[1:])
        return next(n for n in (new[:-1] + str(d) for d in range(10)) if _luhn(n) == 0) if _luhn(value) == 0 else new
    if kind == "ip":
        spans = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
        octets = []
        for octet in value.split("."):
            low, high = spans[len(octet)]
            octets.append(low + draw.below(high - low + 1))
        # No surrogate lies in a private or special network.
        octets[0] = {10: 11, 127: 128, 169: 170, 172: 173, 192: 193}.get(octets[0], min(octets[0], 223))
        return ".".join(map(str, octets))
    if kind.startswith("initial"):
        if len(value) > 1:
            return surrogate(f"name{kind[7:]}", value, key, attempt)[0]
        others = (surrogate("namen", value, key, i)[0] for i in itertools.count(attempt))
        return next(c for c in others if c != value)
    if kind.startswith("name"):
        script = "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "latin"
        syllables = _SYLLABLES[script]
        return "".join(syllables[draw.below(len(syllables))] for _ in range(2 + attempt)) + _ENDING[script, kind[4:]]
    prefix = re.match(r"(?:AKIA|ASIA|gh[pousr]_|xox[abp]-|sk-|[A-Z]{2}(?=\d\d))?", value)[0] if kind in (
        "key", "iban") else ""
    return prefix + _shaped(value[len(prefix):], draw)


def _lay_out(original: str, kind: str, new: str) -> str:
    """Write a canonical surrogate in the format of the mention it replaces."""
    if kind in ("phone", "card", "national", "iban"):
        chars = iter(new)
        return "".join(next(chars) if c.isalnum() else c for c in original)
    if kind.startswith(("name", "initial")):
        return new.upper() if original.isupper() and len(original) > 1 else new.capitalize()
    return new


def replace_entities(text: str | None, attempts: dict[tuple[str, str], int], key: str = KEY) -> str | None:
    found = find_entities(text)
    if not found:
        return text
    out, end = [], 0
    for start, stop, kind, value in found:
        attempt = attempts.get((kind.replace("initial", "name"), value), 0)
        out += [text[end:start], _lay_out(text[start:stop], kind, surrogate(kind, value, key, attempt))]
        end = stop
    return "".join(out) + text[end:]


def entity_table(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The entities of each text: ``text_hash``, ``kind`` and canonical ``value``. Initials follow their names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_runs(batches, 1):
            hashes = rows.column(0).to_pylist()
            found = [(h, kind, value) for h, t in zip(hashes, texts)
                     for kind, value in dict.fromkeys(e[2:] for e in find_entities(t)) if not kind.startswith("initial")]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["text_hash", "kind", "value"])

    return (docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
            .mapInArrow(run, "text_hash long, kind string, value string"))


def settle_collisions(entities: DataFrame, key: str = KEY) -> DataFrame:
    """``kind``, ``value`` and ``attempt`` of the entities whose first surrogate is taken.

    A surrogate is taken if it equals that of another entity or a real value. One of the entities keeps it and the
    others draw again, until all surrogates differ. Only those that draw again are written.
    """
    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, key, a) for k, v, a in zip(kind, value, attempt)], dtype=object)

    # All parts of names share one space, so a surname never reads as somebody's given name.
    def space(kind: Column) -> Column:
        return F.when(kind.startswith("name"), F.lit("name")).otherwise(kind)

    known = stored(entities.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
                   .withColumn("new", draw("kind", "value", "attempt")), "entities")
    real = known.select(space(F.col("kind")).alias("space"), F.col("value").alias("new")).distinct()
    while True:
        spaced = known.withColumn("space", space(F.col("kind")))
        owner = spaced.groupBy("space", "new").agg(
            F.min(F.struct("attempt", "kind", "value")).alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = owner.filter("n > 1").drop("n")
        real_too = real.join(spaced.select("space", "new"), ["space", "new"], "left_semi").withColumn(
            "owner", F.lit(None).cast(shared.schema["owner"].dataType))
        taken = stored(shared.unionByName(real_too).groupBy("space", "new").agg(
            F.min("owner").alias("owner"), F.max(F.col("owner").isNull()).alias("real")), "taken")
        if taken.isEmpty():
            return known.filter("attempt > 0").select("kind", "value", "attempt")
        again = F.col("real") | (F.struct("attempt", "kind", "value") != F.col("owner"))
        known = spaced.join(taken, ["space", "new"], "left").withColumn(
            "attempt", F.col("attempt") + F.coalesce(again, F.lit(False)).cast("int"))
        known = stored(known.select("kind", "value", "attempt", draw("kind", "value", "attempt").alias("new")),
                       "entities")


def with_surrogates(docs: DataFrame, key: str = KEY, text_col: str = "text") -> DataFrame:
    """``docs`` with every entity of its texts replaced; all other columns and all other text stay as they are.

    The same entity gets the same surrogate in every document, and different entities get different ones. The
    surrogate depends on ``key``. Null and empty texts stay so. Texts aren't shuffled unless the list of redrawn
    surrogates is too large to broadcast.
    """
    found = stored(entity_table(docs, text_col), "mentions")
    redrawn = stored(settle_collisions(found, key), "redrawn")
    by_text = stored(found.join(redrawn, ["kind", "value"]).distinct().groupBy("text_hash").agg(
        F.collect_list(F.struct("kind", "value", "attempt")).alias("redrawn")), "redrawn-by-text")

    @F.pandas_udf("string")
    def rewrite(texts: pd.Series, lists: pd.Series) -> pd.Series:
        return pd.Series([replace_entities(t, {} if r is None else {(e["kind"], e["value"]): e["attempt"] for e in r}, key)
                          for t, r in zip(texts, lists)], dtype=object)

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = packed.join(by_text, F.xxhash64(F.col("row")[text_col]) == F.col("text_hash"), "left")
    return joined.withColumn("new", rewrite(F.col("row")[text_col], "redrawn")).select(
        *[(F.col("new") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return with_surrogates(read_columns(spark, data_dir, "documents", "doc_id", "text"))
