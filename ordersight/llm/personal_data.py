"""Personal data in text, by weak supervision.

Emails, IP addresses, card numbers and phone numbers are found by pattern and always reported.
Looser candidates (phone numbers without country code, identity numbers, bank accounts, spelled-out
emails) are put to a vote of labelers: the format's own checks, small gazetteers, cue words nearby,
and how the span stands in its surroundings. Expectation-maximisation estimates how reliable each
labeler is from their agreement on all candidates, and the resulting probabilities train the final
span classifier. Candidates are described by a small discrete profile, so both models are fitted on
one count per profile.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.tables import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE_KINDS = ("email", "ip", "card", "phone")
LOOSE_KINDS = ("local_phone", "identity", "account", "spelled_email")
KINDS = BASE_KINDS + LOOSE_KINDS

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGIT = re.compile(r"[0-9]")
# A run of digits that fails at its first digit fails at every later one, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE = {
    "local_phone": re.compile(r"(?<![0-9+])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20./-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])"),
    "identity": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "account": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    "spelled_email": re.compile(r"\b[A-Za-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{2,63})+"),
}

# Gazetteers: countries that issue IBANs, and endings of mail domains.
IBAN_COUNTRIES = frozenset(
    "AD AE AL AT AZ BA BE BG BH BR BY CH CR CY CZ DE DK DO EE EG ES FI FO FR GB GE GI GL GR GT HR HU IE IL IQ IS IT"
    " JO KW KZ LB LC LI LT LU LV MC MD ME MK MR MT MU NL NO PK PL PS PT QA RO RS SA SC SE SI SK SM TN TR UA VA XK".split()
)
DOMAIN_ENDINGS = frozenset("com org net edu gov info io de fr es it nl uk us eu ch at be pl se ca au br mx".split())
CUES = {
    "local_phone": "tel phone call fax mobil cell telefon appel llam",
    "identity": "ssn social security identity ausweis identit",
    "account": "iban account bank konto compte cuenta",
    "spelled_email": "mail contact write reach kontakt contacto",
}
_COUNTER_CUES = re.compile(r"(?i)version|order|isbn|page|fig|section|chapter|no\.|item|part\x20")
# Characters before a span in which cue words are looked for.
CUE_REACH = 40


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found outwards from each ``@`` in linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the four base kinds; a match that fails its check is dropped."""
    spans = [(s, 0, e) for s, e in emails(text)]
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
        spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _iban_holds(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def votes(kind: str, text: str, start: int, end: int) -> tuple[int, int, int, int]:
    """What each labeler says of a candidate: 1 personal, 0 not, 2 no opinion.

    In order: format checks, gazetteers, cue words before it, and its surroundings.
    """
    span, before = text[start:end], text[max(0, start - CUE_REACH) : start]
    digits = _digits(span)
    if kind == "account":
        form, listed = int(_iban_holds(span)), int(span[:2] in IBAN_COUNTRIES)
    elif kind == "identity":
        form, listed = int(digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00"), 2
    elif kind == "local_phone":
        form, listed = int(9 <= len(digits) <= 11), 2
    else:
        ending = re.split(r"[^A-Za-z0-9]+", span)[-1].lower()
        form, listed = 1, int(ending in DOMAIN_ENDINGS)
    lowered = before.lower()
    if any(cue in lowered for cue in CUES[kind].split()):
        cue = 1
    else:
        cue = 0 if _COUNTER_CUES.search(before) else 2
    around = text[start - 1 : start] + text[end : end + 1]
    return form, listed, cue, int(not re.search(r"[\w/=#-]", around))


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, profile)`` of candidates that touch no base span and no earlier candidate."""
    found = []
    covered = bytearray(len(text))
    for start, _, end in taken:
        covered[start:end] = b"\1" * (end - start)
    for kind, pattern in _LOOSE.items():
        for m in pattern.finditer(text):
            if covered.find(1, m.start(), m.end()) < 0:
                covered[m.start() : m.end()] = b"\1" * (m.end() - m.start())
                profile = LOOSE_KINDS.index(kind)
                for vote in votes(kind, text, m.start(), m.end()):
                    profile = profile * 3 + vote
                found.append((m.start(), KINDS.index(kind), m.end(), profile))
    return found


def candidates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, its ``base`` spans and the ``loose`` candidates with their profiles."""
    base_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    loose_type = pa.list_(
        pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("profile", pa.int32())])
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, loose = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                own = base_spans(text)
                more = loose_spans(text, own) if _DIGIT.search(text) or "at)" in text or "at]" in text else []
                base.append([dict(zip(("start", "kind", "end"), s)) for s in own])
                loose.append([dict(zip(("start", "kind", "end", "profile"), s)) for s in more])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(base, base_type), pa.array(loose, loose_type)], names=["doc_id", "base", "loose"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan,
        "doc_id long, base array<struct<start:long,kind:int,end:long>>,"
        " loose array<struct<start:long,kind:int,end:long,profile:int>>",
    )


def _unpack(profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kind and the four votes of each profile."""
    ballot = np.stack([profiles // 3**i % 3 for i in (3, 2, 1, 0)], axis=1)
    return profiles // 81, ballot


def estimate_truth(ballot: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability that each voting pattern is personal data, by expectation-maximisation.

    Each labeler has a rate of saying yes to personal and to other spans; abstaining says nothing.
    Rates start slightly better than chance and are smoothed, so few candidates cannot fix them.
    """
    yes, no = ballot == 1, ballot == 0
    rate = np.array([[0.8], [0.2]]) * np.ones((2, ballot.shape[1]))
    prior = 0.5
    for _ in range(steps):
        fit = [yes @ np.log(r) + no @ np.log(1 - r) for r in rate]
        truth = 1 / (1 + np.exp(np.clip(fit[1] + np.log(1 - prior) - fit[0] - np.log(prior), -30, 30)))
        for i, weight in enumerate((truth * counts, (1 - truth) * counts)):
            start = (8, 2) if i == 0 else (2, 8)
            rate[i] = (weight @ yes + start[0]) / (weight @ yes + weight @ no + 10)
        prior = (truth @ counts + 5) / (counts.sum() + 10)
    return truth


def train_classifier(profiles: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Score of every profile by a logistic classifier trained on the estimated probabilities."""
    kind, ballot = _unpack(profiles)
    truth = estimate_truth(ballot, counts)
    x = np.column_stack([kind[:, None] == np.arange(len(LOOSE_KINDS)), ballot == 1, ballot == 0]).astype(float)
    w, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-x @ w))
        w -= 2.0 * (x.T @ (share * (chance - truth)) + 1e-3 * w)
    return 1 / (1 + np.exp(-x @ w))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` entries, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per document: ``doc_id``, ``base`` spans, and all ``spans`` with the candidates judged personal.

    A span is ``(start, kind, end)`` in code points, end exclusive, ``kind`` an index into ``KINDS``.
    NULL texts count as empty. The number of profiles is fixed, so the counts fit on the driver.
    """
    found = materialize(candidates(docs))
    rows = found.select(F.explode("loose.profile").alias("profile")).groupBy("profile").count().orderBy("profile").collect()
    accepted: list[int] = []
    if rows:
        profiles = np.array([r["profile"] for r in rows])
        scores = train_classifier(profiles, np.array([float(r["count"]) for r in rows]))
        accepted = profiles[scores >= threshold].tolist()
    chosen = F.filter("loose", lambda s: s["profile"].isin(accepted)) if accepted else F.slice("loose", 1, 0)
    plain = F.transform(chosen, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", "base", F.sort_array(F.concat("base", plain)).alias("spans"))


def scan(docs: DataFrame) -> DataFrame:
    """Personal data of every document as counts per base kind, a digest of the base spans, and all spans."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return find_personal_data(docs).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
