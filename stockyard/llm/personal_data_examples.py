"""Labelled texts that teach which loosely written spans are personal data.

Nothing here is real: names, hosts and numbers are drawn at random and put into ways
of writing them. Each text holds one value of one kind.
"""

from __future__ import annotations

import random

#: Kind, ways of writing a value, what stands before it, and whether it is personal data.
#: A # is any digit, a $ a digit of a valid card number, an ! one of an invalid card number.
FORMS = (
    ("email", ("{name} (at) {host} (dot) org", "{name} [at] {host} [dot] net", "{name}(at){host}.com"),
     ("write to", "ask", "e-mail:", "correo:", "reach me via", "und an", ""), True),
    ("email", ("{name} @ {host}.org", "{name}@ {host}.com", "{name} @{host}.net"), ("e-mail:", "my mail is", "correo", "E-Mail"), True),
    ("email", ("lunch @ {host}.com", "talk @ {host}.org", "{name} @ {host}.net"), ("", "there is", "see you for", "we had"), False),
    ("email", ("look (at) figure.#", "point [at] line.##", "sold @ #.##", "{name} @ ##.#"), ("", "then", "we", "items"), False),
    ("ip", ("10.##.1##.2#", "172.16.#.##", "192.168.1.1##"), ("host", "server", "from", "log of", ""), True),
    ("ip", ("10.##.3##.#", "4##.#.#.#", "1.2.#.9##"), ("section", "version", "host", "release", ""), False),
    ("card", ("$$$$ $$$$ $$$$ $$$$", "$$$$-$$$$-$$$$-$$$$", "$$$$$$$$$$$$$$$$"), ("card", "visa", "paid with", "carte", ""), True),
    ("card", ("!!!! !!!! !!!! !!!!", "!!!!-!!!!-!!!!-!!!!", "!!!!!!!!!!!!!!!!"), ("card", "order", "serial", "tracking", ""), False),
    ("phone", ("(5##) ###-####", "(5##) ### ####"), ("call", "phone:", "reach us at", "we are on", ""), True),
    ("phone", ("5##-###-####", "5##.###.####", "5## ### ####"), ("tel", "phone:", "fax", "call", "mobil"), True),
    ("phone", ("+1 5## ### ####", "+1-5##-###-####"), ("", "tel", "reach us at"), True),
    ("phone", ("5## ### ####", "5##-###-####", "5##.###.####"), ("values", "rows", "of lot", "", "between"), False),
    ("phone", ("X-5##-###-####", "part_(5##) ###-####", "B5##-(5##) ###-####"), ("", "item", "see", "phone"), False),
)
_SYLLABLES = ("an", "be", "cor", "da", "el", "fi", "gus", "ho", "im", "jo", "ka", "lu", "mar", "ne", "ol", "pe")


def _luhn_sum(digits: list[int]) -> int:
    """Sum of the digits in which every second one from the right counts double, less 9 above 9."""
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))


def _card(valid: bool, draw: random.Random) -> list[int]:
    digits = [4, *[draw.randrange(10) for _ in range(14)]]
    check = -_luhn_sum([*digits, 0]) % 10
    return [*digits, check if valid else (check + draw.randrange(1, 10)) % 10]


def _fill(form: str, draw: random.Random) -> str:
    """The form with a random name, host and digits."""
    def word() -> str:
        return "".join(draw.choices(_SYLLABLES, k=2))

    cards = {"$": iter(_card(True, draw)), "!": iter(_card(False, draw))}
    text = form.format(name=draw.choice(("", f"{word()}.")) + word(), host=word())
    return "".join(str(next(cards[c])) if c in cards else str(draw.randrange(10)) if c == "#" else c for c in text)


def examples(per_form: int, seed: int = 11) -> list[tuple[str, str, bool]]:
    """``per_form`` texts for each entry of ``FORMS``, as (kind, text, whether it is personal data)."""
    draw = random.Random(seed)
    ends = (" today", " again", ", thanks", " .", "")
    return [(kind, f"so {draw.choice(before)} {_fill(draw.choice(forms), draw)}{draw.choice(ends)}", personal)
            for kind, forms, before, personal in FORMS for _ in range(per_form)]
