"""Synthetic sentences with labelled PII, used to train the default span model.

All values are randomly generated; none is real personal data. In a format string, ``#`` is a digit, ``%`` a nonzero
digit, ``~`` a hexadecimal digit, ``^`` a letter or digit, ``!`` an uppercase letter and ``&`` an uppercase letter or
digit. ``{w}`` and ``{W}`` are lowercase and capitalized words, ``{b}`` is a byte value, ``{G}`` a given name, ``{M}`` a
month, ``{S}`` a street type and ``{s}`` a street name suffix.
"""

from __future__ import annotations

import random
import re
from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple

from factorlake.llm.pii_patterns import Span, passes_luhn
from factorlake.llm.pii_segments import GIVEN_NAMES, MONTHS, STREET_ENDINGS, STREETS


class _PhraseTemplate(NamedTuple):
    """Pipe-separated value formats, prefixes and suffixes for a PII kind, or for negatives if ``kind`` is None."""

    kind: str | None
    forms: str
    cues: str = ""
    sequels: str = ""
    weight: int = 1


_PHONE_FORMATS = (
    "+% (###) ###-####|(###) ###-####|###-###-####|###.###.####|+%# ## #### ####|+%# ### #######|+%##########|"
    "+%-###-###-####|0% ## ## ## ##|+% ### ### ####|1-###-###-####|0%# #### ####|0%### ######|0%#/#######|"
    "0%## #######|00%# ## #### ####|00%# ### #######|+%# % ## ## ## ##|+%# (0)## #### ####"
)
_CARD_FORMATS = (
    "################|#### #### #### ####|####-####-####-####|#### ###### #####"
)
_DIGEST_FORMATS = f"{'~' * 40}|{'~' * 32}|{'~' * 64}|{'~' * 18}"
_KEY_FORMATS = f"{_DIGEST_FORMATS}|{{w}}_#{'^' * 30}a#|{{w}}-#{'^' * 24}A#|{'^#' * 10}|AKIA{'&' * 16}"
_ACCOUNT_FORMATS = (
    "DE## #### #### #### #### ##|FR## #### #### #### #### #### ###|DE####################|"
    "GB## !!!! #### #### #### ##|GB##!!!!##############|NL## !!!! #### #### ##|NL##!!!!##########"
)
_EMAIL_FORMATS = (
    "{w}@{w}.com|{w}.{w}##@{w}#.{w}.org|{W}_{w}@{w}.net|{w} [at] {w} [dot] com|{w}.{w} (at) {w}.org|{w}[at]{w}.com|"
    "{w} (at) {w} (dot) net|{w} @ {w}.com"
)
_IP_FORMATS = "{b}.{b}.{b}.{b}|{b}.{b}.{b}.{b}|~~~~:~~~:~~~~::~~|~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~"
_ADDRESS_FORMATS = "%# {W} {S}|%## {W} {S}|%### {W} {W} {S}|% {W} {S}|%##! {W} {S}|{W}{s} %#|{W}{s} %|%# {S} de {W}"
_DATE_FORMATS = "1# {M} 19##|% {M} 20##|{M} %, 19##|{M} 2#, 19##|19##-0%-1#|0%/1#/19##|1#/0%/20##|1#.0%.19##|%th {M} 19##"
_PASSWORD_FORMATS = "{w}#|{W}##|{w}###|{W}#{w}#|{w}_{w}##"
_NUMBER_FORMATS = (
    "%|%#|%##|19##|20##|%.#|%.##|%.#.#|v%.#.##|%.#.####.###|1#:3#|1#:3#:0#|$%#.##|%,###|%,###,###|%#-%#|19##-20##|"
    "% {w}|%## {w}|%####|%# %# %#|19## 19## 20##|(19##)|[%#]|{W}-%#|@{w}|%#th|978-#-###-#####-#|%######|%########|"
    "%##########|+%#|+%.#|-%|% + % = %#|%##.###|0.############|%# {W}|{W} %#|%# {W} {W}|9##.#.#.#"
)
_PLACE_FORMATS = "{W} {W}|{W}|the {W} {W}|{W} {W} {W}|{W} {S}|{M}|!!! !!!!|!!!!!!|{W} of {W}|{W}, {W}"
_TITLES = (
    "Mr|Mr.|Mrs|Mrs.|Ms|Ms.|Dr|Dr.|Prof.|Dear|Herr|Frau|Mme|Sr.|Sra.|name is|Name:"
)
_ROLES = "Patient|Patient:|Regards,|Sincerely,|signed by|Signed,|Author:|Customer:|Attn:|Employee|Contact:|I am"
_AUDIENCES = "Customer|Customers|Sir|Madam|Team|Reader|Readers|Friends|User|All|Colleagues|Members|Parents|Editor"

_PHRASE_TEMPLATES = (
    _PhraseTemplate(
        "email", _EMAIL_FORMATS, "||||email|mail:|write to|contact", weight=3
    ),
    _PhraseTemplate(
        "phone",
        _PHONE_FORMATS,
        "||||||call|phone:|Tel.|Tel:|fax|mobile|on|at",
        weight=8,
    ),
    _PhraseTemplate(
        "phone",
        "###-####|##########|### ### ####",
        "call|phone:|Tel:|mobile|phone number is",
    ),
    _PhraseTemplate(
        "card", _CARD_FORMATS, "||||||card|card number|credit card:|paid with", weight=4
    ),
    _PhraseTemplate("ip", _IP_FORMATS, "||||from|host|IP|server", weight=2),
    _PhraseTemplate(
        "secret",
        _KEY_FORMATS,
        '|||||token = "|api_key = "|password=|secret:|secret=|Bearer|key="',
        weight=4,
    ),
    _PhraseTemplate(
        "secret",
        _PASSWORD_FORMATS,
        "password:|password=|password is|passwd:|pwd=|passcode|Passwort:",
        weight=3,
    ),
    _PhraseTemplate("national_id", "###-##-####", "|||SSN|social security number|ID:"),
    _PhraseTemplate(
        "bank_account", _ACCOUNT_FORMATS, "|||IBAN|account|IBAN:", weight=3
    ),
    _PhraseTemplate("name", "{W}|{W} {W}|{G}|{G} {W}|{W} {W}-{W}", _TITLES, weight=7),
    _PhraseTemplate("name", "{W} {W}|{G} {W}", _ROLES, weight=4),
    _PhraseTemplate(
        "name",
        "{G} {W}|{G} {W}|{G} {G}|{G} {W}-{W}|{G} !. {W}|{G} {G} {W}",
        "||||by|to|with|and",
        weight=6,
    ),
    _PhraseTemplate("name", "{W} {W}", "", ", born|, aged| said| lives", weight=2),
    _PhraseTemplate(
        "address", _ADDRESS_FORMATS, "|||lives at|Address:|to|at", weight=5
    ),
    _PhraseTemplate(
        "birth_date",
        _DATE_FORMATS,
        "born|born on|DOB:|DOB|date of birth:|birth is|Birthday:|geboren am",
        weight=5,
    ),
    _PhraseTemplate(
        None,
        _DATE_FORMATS,
        "||on|released|since|Date:|held on|published|is|by",
        weight=4,
    ),
    _PhraseTemplate(
        None,
        _NUMBER_FORMATS,
        "|||||version|page|on|in|about|chapter|Figure|License, version|at|No.",
        weight=12,
    ),
    _PhraseTemplate(None, _PASSWORD_FORMATS, "||is|model:|file=|uses"),
    _PhraseTemplate(
        None,
        _CARD_FORMATS,
        "order|invoice|tracking number|timestamp|timestamp:|serial|ts=|time:",
        weight=3,
    ),
    _PhraseTemplate(
        None,
        "%-###-#####-#|0-###-#####-#|0-##-######-#|978##########|##########",
        "|ISBN|ISBN:|timestamp|order",
    ),
    _PhraseTemplate(
        None,
        _DIGEST_FORMATS,
        "commit|checksum|checksum:|md5:|md5|sha1:|sha256:|hash|digest:|revision",
        weight=3,
    ),
    _PhraseTemplate(None, _PLACE_FORMATS, "||||in|at|from|to|by|the|The", weight=10),
    # A given name on its own does not identify a person.
    _PhraseTemplate(None, "{G}", "||.|.|.|by|to|with|and", weight=3),
    _PhraseTemplate(None, _AUDIENCES, "Dear", weight=3),
    _PhraseTemplate(
        None,
        "{w}|{w} {w}|the|not",
        "password|password is|name is|patient|born|call|card|dear",
        weight=2,
    ),
)
_COMMON_WORDS = (
    "the of and to a in is that for it with as was on are by this from de la el que les des der die und"
).split()
_PLACEHOLDER_CHARS = {
    "#": digits,
    "%": digits[1:],
    "~": digits + "abcdef",
    "^": ascii_letters + digits,
    "!": ascii_uppercase,
}
_PLACEHOLDER_CHARS |= {
    "&": ascii_uppercase + digits,
    "{b}": list(map(str, range(256))),
    "{G}": GIVEN_NAMES,
    "{M}": MONTHS,
}
_PLACEHOLDER_CHARS |= {"{S}": STREETS, "{s}": STREET_ENDINGS}


def generate_synthetic_word(rng: random.Random) -> str:
    """Generate a word of two to four random syllables."""
    return "".join(
        rng.choice("bcdfghklmnprstvz") + rng.choice("aeiouaeioué")
        for _ in range(rng.randint(2, 4))
    )


def _fill_placeholders(value_format: str, rng: random.Random) -> str:
    def sample_replacement(match: re.Match) -> str:
        if match[0] in _PLACEHOLDER_CHARS:
            return rng.choice(_PLACEHOLDER_CHARS[match[0]])
        return (
            generate_synthetic_word(rng).title()
            if match[0] == "{W}"
            else generate_synthetic_word(rng)
        )

    return re.sub(r"[#%~^!&]|\{\w\}", sample_replacement, value_format)


def _generate_filler(rng: random.Random) -> str:
    words = [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else generate_synthetic_word(rng)
        )
        for _ in range(rng.randint(0, 3))
    ]
    cased_words = [word.title() if rng.random() < 0.2 else word for word in words]
    return " ".join(
        word + rng.choice([*[""] * 12, ",", ",", ".", ".", "!!", "***", " |"])
        for word in cased_words
    )


def _generate_phrase(rng: random.Random) -> tuple[str, list[Span]]:
    kind, *choices, _ = rng.choices(
        _PHRASE_TEMPLATES, [template.weight for template in _PHRASE_TEMPLATES]
    )[0]
    value_format, cue, suffix = (rng.choice(choice.split("|")) for choice in choices)
    before, value, after = (
        _generate_filler(rng),
        _fill_placeholders(value_format, rng),
        _generate_filler(rng),
    )
    if kind == "card" and rng.random() < 0.6:
        value = next(
            value[:-1] + digit
            for digit in digits
            if passes_luhn(re.sub(r"\D", "", value[:-1]) + digit)
        )
    terminator = (
        '"'
        if cue.endswith('"')
        else suffix or rng.choice(["", "", "", "", ",", ".", ")", "!!", "###", "\n"])
    )
    # A capitalized word next to a name would read as part of the name.
    if kind == "name":
        before = before.lower()
        after = after if terminator else after.lower()
    before = f"{before} {cue}" + " " * (not cue.endswith(('"', "=")))
    return f"{before}{value}{terminator} {after}", (
        [Span(kind, len(before), len(before) + len(value))] if kind else []
    )


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    (text, spans), (next_text, next_spans) = _generate_phrase(rng), _generate_phrase(
        rng
    )
    if rng.random() < 0.5 or next_text.lstrip()[0].isupper():
        return text, spans
    offset = len(text) + 1
    return f"{text} {next_text}", spans + [
        Span(kind, start + offset, end + offset) for kind, start, end in next_spans
    ]


def generate_synthetic_examples(
    count: int = 6000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate short texts containing PII and hard negatives, each paired with its ground-truth spans."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]
