"""Synthetic training data for the PII detector, for use when no annotated corpus is available.

All names, numbers and credentials are randomly generated from the templates below.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from restframe.llm.pii_segments import BASE_KINDS, KINDS, Span

# Template syntax: # is a digit, {x3} is three characters from alphabet x, {w} is a word and {W} is a name.
_ALPHABETS = {
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "L": string.ascii_uppercase,
    "U": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
    "d": string.digits,
}

# Each entry is (kind, context prefixes, entity templates). A kind of None marks hard negatives that resemble PII.
_FORMATS = (
    (
        "email",
        "|email: |write to ",
        "{w} at {w} dot com|{w}.{w} [at] {w} [dot] org|{w}(at){w}.net|{w}é@{w}é.fr",
    ),
    (
        "ip",
        "|ip |host ",
        "2001:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}|fe80::{h4}:{h4}:{h4}|2001:db8::{h4}:{h3}",
    ),
    (
        "card",
        "||card |card number: ",
        "{d16}|{d16}|#### #### #### ####|####-####-####-####|3### ###### #####",
    ),
    (
        "phone",
        "||call |Tel. |phone: ",
        "(###) ###-####|###-###-####|###.###.####|0### #######|0# ## ## ## ##",
    ),
    (
        "phone",
        "|call ",
        "+1 (###) ###-####|+1 (###) ###-####|+## ## {d7}|+#-###-###-####",
    ),
    ("ip", "|ip |host ", "1##.##.1##.#|##.1##.##.1##|#.##.#.##|1##.1##.##.##"),
    (
        "phone",
        "call |Tel. |phone: |fax |mobile ",
        "###-####|{d10}|### ### ###|+## ## ###",
    ),
    (
        "secret",
        "|key ",
        "AKIA{U16}|AKIA{U16}|AKIAQ{L15}|ASIA{U16}|ghp_{m36}|sk-{m40}|xoxb-{d11}-{m24}",
    ),
    (
        "secret",
        'token = "|TOKEN = "|token=|api_key: |secret = "|"key": "|Bearer ',
        "{h32}|{h40}|{H40}|{m24}|{m40}",
    ),
    (
        "secret",
        "password=|PASSWORD=|password: |password is |pwd=|passwd = '",
        "{h18}|{H18}|{m10}|{w}##|{W}####|{w}",
    ),
    (
        "name",
        "Mr. |Mrs. |Ms |Dr. |Prof. |Herr |Frau |Mme |Sr. |Sra. |Dear |name is |Name: ",
        "{W}|{W} {W}|{W} {W}-{W}",
    ),
    (
        "account",
        "|IBAN |account ",
        "DE## #### #### #### #### ##|GB##{L4}{d14}|FR{d25}|ES## #### #### #### #### ####",
    ),
    ("identity", "|SSN |ssn: ", "###-##-####"),
    ("identity", "passport |passport number |SSN ", "{d9}|{L1}{d8}"),
    (
        "address",
        "|lives on |address: ",
        "## {W} Street|### {W} Avenue|#### {W} {W} Road|# {W} Lane|### {W} St",
    ),
    (
        None,
        "|on |since |from ",
        "20##-0#-1#|1#/0#/20##|1#.0#.19##|19##|20##|1#:##|1#:##:##|19##-20##|# March 20##",
    ),
    (
        None,
        "|version |Version |License, version |BY-NC |BY |v",
        "#|#.#|#.#|#.##|#.#.#|#.##.#-rc#|###.###.###.9##",
    ),
    (
        None,
        "|about |page |$|No. |chapter ",
        "#|##|###|####|{d5}|{d6}|{d7}|#,###|#,###,###|##.##|##-##|#.{d8}|{d11}",
    ),
    (
        None,
        "order |invoice |tracking |ISBN |serial ",
        "{d16}|{d13}|{d10}|{d9}|978-#-###-#####-#|{L2}-{d6}",
    ),
    (
        None,
        "|commit |sha256 |md5: |id=",
        "{h7}|{h32}|{h40}|{h64}|{h8}-{h4}-{h4}-{h4}-{h12}",
    ),
    (
        None,
        "||the ",
        "{w}#|{L2}##|#th|##px|@{w}|dot|dot {w}|# {W}|## {W} {W}|{W} ##|# # ## #|## ## ###|{w}_#.txt",
    ),
    (None, "the key is |the secret is |token is |key: ", "{w}"),
)

_SYLLABLES = "an ber ción de el en er es ge ing la lich ma ment on ou que re sch sta th tion un ver".split()
_COMMON_WORDS = "the of and to in is at for with de la und der que".split()
_ENDINGS = (
    "",
    "",
    "",
    "",
    "",
    ".",
    ".",
    ",",
    ",",
    ";",
    "!",
    "!!",
    "?",
    "***",
    "###",
    "$$$",
    "%%%",
    " |",
)


def generate_annotated_lines(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` annotated lines of filler words around an entity, two adjacent entities or a hard negative."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))

    def expand_placeholder(match: re.Match) -> str:
        code, length = match[1] or "d", int(match[2] or 1)
        if code in "wW":
            return generate_word() if code == "w" else generate_word().title()
        return "".join(rng.choices(_ALPHABETS[code], k=length))

    def generate_filler(case_fn) -> list[str]:
        words = (
            rng.choice((generate_word(), rng.choice(_COMMON_WORDS)))
            for _ in range(rng.randint(0, 2))
        )
        return [case_fn(word) + rng.choice(_ENDINGS) for word in words]

    standalone_formats = [
        (kind, "", templates)
        for kind, prefixes, templates in _FORMATS
        if kind in BASE_KINDS and prefixes[0] == "|"
    ]
    for line_index in range(count):
        line_formats = [_FORMATS[line_index % len(_FORMATS)]]
        if line_formats[0][0] in BASE_KINDS:
            line_formats += rng.choices(standalone_formats, k=rng.randint(0, 1))
        case_fn = rng.choice(
            (
                str.lower,
                str.lower,
                str.lower,
                str.upper,
                *[str.title] * (line_formats[0][0] != "name"),
            )
        )
        parts, spans = generate_filler(case_fn), []
        for kind, prefixes, templates in line_formats:
            prefix = rng.choice(prefixes.split("|"))
            entity = re.sub(
                r"#|\{(\w)(\d*)\}", expand_placeholder, rng.choice(templates.split("|"))
            )
            if kind:
                start = len(" ".join([*parts, prefix]))
                spans.append(Span(start, KINDS.index(kind), start + len(entity)))
            parts.append(prefix + entity + prefix[-1:] * prefix.endswith(("'", '"')))
        parts[-1] += rng.choice(_ENDINGS)
        yield " ".join(parts + generate_filler(case_fn)), spans
