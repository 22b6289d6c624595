"""Replacing personal data and secrets by keyed surrogates of the same type and format.

Every surrogate comes from a keyed permutation of the values of one format, so equal
values get equal surrogates in all documents and different values never share one,
without any exchange between tasks. The permutation is an encryption E applied as
``D(E(x) + 1)``, which moves every value. Letters stay letters of their script and
case, vowels stay vowels, digits stay digits; card numbers keep their check-sum
state, addresses their range, known given names their gender and script.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common given names by script and gender; a name is replaced within its row.
GIVEN_NAMES = [
    """Anna Maria Laura Julia Sophie Emma Claire Elena Lucía Carmen Ingrid Marta Alice Sarah Emily Hannah Linda Mary Patricia
    Jennifer Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Donna Michelle Carol
    Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha
    Katherine Catherine Christine Helen Rachel Carolyn Janet Diane Heather Julie Joyce Victoria Kelly Christina Joan Evelyn
    Lauren Judith Olivia Martha Cheryl Megan Andrea Ann Anne Jane Jacqueline Teresa Gloria Theresa Sara Janice Judy
    Charlotte Isabella Amelia Chloe Lucy Eleanor Zoe Fiona Marie Nathalie Isabelle Sylvie Françoise Monique
    Valérie Céline Aurélie Camille Léa Manon Chantal Brigitte Hélène Élodie Amélie Juliette Louise Mathilde Margaux Inès Sabine
    Petra Monika Ursula Renate Helga Karin Gisela Katharina Susanne Claudia Birgit Heike Anja Silke Kerstin Katja Nadine Lena
    Leonie Johanna Greta Frieda Heidi Jutta Angelika Gabriele Martina Stefanie Carla Ana Isabel Pilar Dolores Cristina Paula
    Lucia Sofía Sofia Beatriz Rocío Raquel Mónica Silvia Montserrat Alba Irene Inés Yolanda Nuria Francesca Giulia Chiara
    Priya Fatima Aisha Yuki Mei""".split(),
    """John Peter Paul Thomas Michael David Daniel Pierre Jean Carlos Juan Hans Martin Robert William James Richard Joseph
    Charles Christopher Matthew Anthony Mark Donald Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Edward Jason
    Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick
    Frank Raymond Jack Dennis Jerry Tyler Aaron Adam Henry Nathan Douglas Zachary Kyle Walter Ethan Jeremy Harold Keith Roger
    Arthur Lawrence Sean Oliver Harry Simon Philip Ian Graham Boris Barack Joe Bill Bob Tom Jim Steve Mike Philippe Michel
    François Jacques Nicolas Laurent Olivier Christophe Julien Antoine Guillaume Alain Bernard Gérard Frédéric Stéphane Sébastien
    Mathieu Thierry Étienne Louis Henri Marcel René André Luc Marc Klaus Jürgen Wolfgang Dieter Manfred Uwe Günter Günther
    Helmut Heinz Horst Gerhard Werner Karl Heinrich Stefan Andreas Matthias Markus Christian Sebastian Tobias Florian Felix
    Lukas Jonas Maximilian Johannes Friedrich Otto Ulrich Bernd Ralf Jens Torsten Sven Kai José Antonio Manuel Francisco Javier
    Miguel Ángel Alejandro Pedro Pablo Sergio Fernando Jorge Luis Alberto Álvaro Diego Rafael Raúl Enrique Ramón Andrés Iván
    Óscar Rubén Ignacio Giovanni Marco Luca Giuseppe Mohammed Muhammad Ahmed Ali Omar Hiroshi Wei Raj""".split(),
    """Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Анастасия Юлия Дарья Людмила Галина Марина Валентина
    Нина Ксения Алина Полина""".split(),
    """Иван Сергей Дмитрий Алексей Андрей Николай Михаил Владимир Александр Павел Пётр Виктор Юрий Олег Игорь Максим Евгений
    Борис Константин Антон""".split(),
]
ROW_OF = {name: names for names in GIVEN_NAMES for name in names}
#: Common surnames that are hardly ever other words; each is a person's name, with a capitalised word before it.
SURNAMES = set(
    """Smith Johnson Williams Jones Davis Miller Wilson Anderson Thompson Robinson Harris Lewis Campbell Mitchell Roberts
    Phillips Evans Edwards Collins Stewart Morris Murphy Peterson Richardson Watson Hughes Sanders Jenkins Patterson Simmons
    Henderson Hamilton Sullivan Wallace O'Brien O'Connor O'Neill McDonald Patel Nguyen Singh Khan Müller Schmidt Schulz Schulze
    Hoffmann Schäfer Meyer Meier Maier Mayer Krüger Hartmann Schmitt Schmitz Lehmann Köhler Herrmann Dupont Durand Dubois Moreau
    Lefebvre Leroy Girard Bonnet Lambert Rousseau Fournier Morel Mercier García Garcia Rodríguez Rodriguez González Gonzalez
    Fernández Fernandez López Lopez Martínez Martinez Sánchez Sanchez Pérez Perez Gómez Gomez Jiménez Ruiz Hernández Hernandez
    Díaz Álvarez Muñoz Romero Gutiérrez Ramírez Torres Vázquez Иванов Иванова Петров Петрова Смирнов Смирнова Кузнецов Кузнецова
    Попов Попова Соколов Соколова Новиков Новикова Морозов Морозова Волков Волкова""".split()
)
#: Capitalised words that begin sentences, or stand before a name without being a part of it.
NO_NAMES = set(
    """The A An And But Or If When While As In On At By For From To Of With After Before Since Then That This These Those He She
    It We They You His Her Our Their My Is Was Are Were Has Had Did Does Do Will Would Can Could Not No Yes So Yet Also Both Only
    Even Dear Hello Hi Who What Where Why How Yesterday Today Tomorrow Later However Der Die Das Den Dem Des Ein Eine Und Aber Oder
    Wenn Als Wie Wo Was Wer In Im Am An Auf Bei Mit Von Vom Zu Zum Nach Vor Für Er Sie Es Wir Ihr Ich Ist War Hat Auch Gestern Heute
    Liebe Lieber Hallo Le La Les Un Une Et Mais Ou Où Si Quand Comme Dans Sur À Au Aux De Du Pour Par Avec Après Avant Il Elle On Nous
    Vous Ils Elles Je Est Cher Chère Bonjour El Los Las Una Y O Pero Cuando Como En Con Sin Por Para Según Tras Él Ella Yo Es Querido
    Querida Hola И А Но В На С От По Для Он Она Я Мы Вы Когда Как""".split()
)
#: Forms of address that mark the capitalised words after them as a person's name, and words that introduce one.
TITLES = (
    "Mr Mrs Ms Miss Mx Dr Prof Professor Doctor Sir Madam Lady Lord Judge Senator President Captain Herr Herrn Frau Doktor "
    "Señor Señora Señorita Sr Sra Srta Don Doña Monsieur Madame Mademoiselle Mme Mlle Docteur Professeur Signor Signora Господин Госпожа"
).split()
INTRODUCTIONS = (
    "my name is|mein name ist|ich hei(?:ß|ss)e|je m['’]appelle|mon nom est|me llamo|mi nombre es|меня зовут|mi chiamo|signed by|"
    "(?:author|auteur|autor|autora|patient|patientin|paciente|contact|ansprechpartner):"
)
INTRODUCING = set("name heiße heisse appelle nom llamo nombre зовут chiamo signed author auteur autor autora".split()) | set(
    "patient patientin paciente contact ansprechpartner".split()
)
#: Sets of letters that replace each other, one row for each script, kind and case.
LETTERS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "0123456789",
]
CLASS_OF = {c: s for s in LETTERS for c in s}
HEX = "0123456789abcdef"

_upper = "".join(c for c in map(chr, range(0x530)) if c.isupper())
#: A capitalised word, a name of such words joined by hyphens, and what may stand between the names of one person.
_word = rf"(?:[{_upper}]['’])?[{_upper}][^\W\d_]+"
_full = rf"{_word}(?:-{_word})*\b"
_link = rf"[ \n](?:(?:von|van|de|del|della|di|da|du|la|le|der|den|zu|zur|dos|bin|ibn|al) ){{0,3}}(?:[{_upper}]\. ?){{0,2}}"
NAME_WORD, NAME = re.compile(rf"(?<!\w){_word}"), re.compile(rf"(?<!\w){_full}")
NAMES = re.compile(rf"(?<!\w){_full}(?:{_link}{_full})*")
INTRODUCED = re.compile(
    rf"(?<!\w)(?:(?:(?:{'|'.join(TITLES)})\b\.? |M\. )+|(?i:{INTRODUCTIONS}) )(?P<name>{_full}(?:{_link}{_full})?)"
)
#: What may stand between two digits of a phone number, and dates that look like one with a leading 0.
_gap = r"\)?(?: ?[./-] ?|[ \xa0\u202f])?\(?(?:0\) ?)?"
_date = r"\d\d[ /-]\d\d[ /-](?:19|20)\d\d(?!\d)|\d\d[/-]\d\d[/-]\d\d(?![/-]?\d)"
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}",
    "secret": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|\bgh[pousr]_[A-Za-z0-9]{30,}|\bsk-[A-Za-z0-9_-]{20,}",
    "assigned": r"(?i:(?:(?<=password)|(?<=passwd)|(?<=secret)|(?<=token)|(?<=api_key)|(?<=apikey))[\"']?[ \t]{0,3}[=:][ \t]{0,3}[\"']?)"
    r"(?P<value>[^\s\"',;]{8,})",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])(?!00[1-9])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)",
    "phone": rf"(?<![\w.])(?:(?:\+|00(?=[1-9](?:{_gap}\d){{7}}))\d(?:{_gap}\d){{4,26}}"
    r"|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    rf"|(?!{_date})\(?0[1-9](?:\)?(?: ?[/-] ?|[ \xa0\u202f])?\d){{6,10}}|0[1-9](?:\.\d\d){{4}}"
    r"|(?<!\d[ -])(?:[6-9]\d\d(?:[ -]\d{3}){2}|[6-9]\d\d(?:[ .-]\d\d){3}|[6-9]\d[ .-]\d{3}(?:[ .-]\d\d){2})(?![ -]\d| ?[€$£%])"
    rf"|(?i:\b(?:t[eé]l(?:[eé](?:f|ph)on\w*)?|phone|fax|mobile?|m[oó]vil|handy|portable|call)\b)[.:]{{0,2}} ?"
    rf"(?P<dialled>\(?\d(?:{_gap}\d){{5,14}}))(?![\w]|\.\d)",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
#: What a line must hold to be searched: a digit or @, else one of these words somewhere in its text.
SIGNS, WORDS = re.compile(r"[@\d]"), re.compile(r"\w+")
CUES = ("password", "passwd", "secret", "token", "api_key", "apikey", "akia", "asia", "sk-", "ghp_")
_marks = {w for name in (*ROW_OF, *SURNAMES) for w in WORDS.findall(name) if len(w) > 1}
PERSON_MARKS = {*TITLES, "M", *INTRODUCING, *(w.capitalize() for w in INTRODUCING), *_marks, *(w.upper() for w in _marks)}


LONGEST_PART = 256


class Surrogates:
    """Keyed replacements; equal keys give equal replacements everywhere."""

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, tweak: str, n: int, value: int, bits: int) -> int:
        text = f"{tweak}|{n}|{value}".encode()
        size = (bits + 7) // 8
        return int.from_bytes(hashlib.shake_256(self.key + b"|" + text).digest(size), "big") & ((1 << bits) - 1)

    def _cipher(self, value: int, size: int, tweak: str, back: bool) -> int:
        """A permutation of range(size): a balanced Feistel network, repeated until it lands inside."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        while True:
            left, right = value >> half, value & ((1 << half) - 1)
            for n in reversed(range(6)) if back else range(6):
                if back:
                    left, right = right ^ self._round(tweak, n, left, half), left
                else:
                    left, right = right, left ^ self._round(tweak, n, right, half)
            value = left << half | right
            if value < size:
                return value

    def moved(self, value: int, size: int, tweak: str) -> int:
        """Another number of range(size), different for different values."""
        if size < 2:
            return value
        return self._cipher((self._cipher(value, size, tweak, False) + 1) % size, size, tweak, True)

    def respelled(self, text: str, tweak: str, sets: dict[str, str] = CLASS_OF) -> str:
        """``text`` with each letter and digit replaced within its set; all else stays.

        A long text is replaced in parts. Each depends on those before it, so different texts stay different.
        """
        if len(text) > LONGEST_PART:
            parts, before = [], hashlib.sha256()
            for i in range(0, len(text), LONGEST_PART):
                part = text[i : i + LONGEST_PART]
                parts.append(self.respelled(part, f"{tweak}|{before.hexdigest()}", sets))
                before.update(part.encode())
            return "".join(parts)
        classes = [sets.get(c) for c in text]
        value, size = 0, 1
        for c, letters in zip(text, classes):
            if letters:
                value, size = value * len(letters) + letters.index(c), size * len(letters)
        value = self.moved(value, size, tweak + "|" + "".join(letters[0] if letters else c for c, letters in zip(text, classes)))
        out = []
        for c, letters in zip(reversed(text), reversed(classes)):
            if letters:
                value, place = divmod(value, len(letters))
                c = letters[place]
            out.append(c)
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        """Mailbox and domain change apart, so addresses of one domain keep sharing one; the top domain stays."""
        box, _, domain = text.rpartition("@")
        host, _, top = domain.rpartition(".")
        return f"{self.respelled(box, 'box')}@{self.respelled(host, 'host')}.{top}"

    def secret(self, text: str) -> str:
        """A known prefix stays; hexadecimal values stay hexadecimal."""
        head = re.match(r"AKIA|ASIA|gh[pousr]_|sk-|", text)[0]
        rest = text[len(head) :]
        hexadecimal = {c: HEX for c in HEX} if set(rest) <= set(HEX) else CLASS_OF
        return head + self.respelled(rest, "secret", hexadecimal)

    assigned = secret

    def iban(self, text: str) -> str:
        """The country stays; check digits change with the rest."""
        return text[:2] + self.respelled(text[2:], "iban")

    def ip(self, text: str) -> str:
        """An address of the same range: private stays private, public stays public."""
        value = int.from_bytes(bytes(map(int, text.split("."))), "big")
        kind = _address_range(value)
        while True:
            value = self.moved(value, 1 << 32, "ip")
            if _address_range(value) == kind:
                return ".".join(map(str, value.to_bytes(4, "big")))

    def ssn(self, text: str) -> str:
        """Digits change, hyphens stay."""
        return self.respelled(text, "ssn")

    def card(self, text: str) -> str:
        """The first digit (the issuer's kind), grouping and check-sum state stay; the last digit follows the others."""
        digits = [i for i, c in enumerate(text) if c.isdigit()]
        state = _luhn(text)
        out = list(text[:1] + self.respelled(text[1 : digits[-1]], "card") + text[digits[-1] :])
        for last in "0123456789":
            out[digits[-1]] = last
            if _luhn("".join(out)) == state:
                return "".join(out)
        raise ValueError("no check digit fits")

    def phone(self, text: str) -> str:
        """The country code stays, else the first digit other than 0 and what is before it."""
        code = re.match(r"(?:\+|00)\d{1,3}(?=\D)|\(?0*[1-9]?", text)[0]
        return code + self.respelled(text[len(code) :], "phone")

    def person(self, text: str) -> str:
        """Each word of a name by itself, so that it is the same alone and beside others; particles like "von" stay."""
        return re.sub(r"(?:[^\W\d_]['’])?[^\W\d_]+", lambda m: m[0] if m[0].islower() else self._name_word(m[0]), text)

    def _name_word(self, word: str) -> str:
        """A known given name becomes another of its gender and script; other words are respelled, never as a known one."""
        if _plain(word) != word:
            return self._name_word(_plain(word)).upper()
        if names := ROW_OF.get(word):
            return names[self.moved(names.index(word), len(names), names[0])]
        new = self.respelled(word, "name")
        while new in ROW_OF:
            new = self.respelled(new, "name")
        return new

    def replace(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """The text with surrogates, and (kind, start, end) of each in the new text.

        Raises if two different values of a kind would share a surrogate.
        """
        lower = text.lower()
        marked = any(w in lower for w in CUES)
        places, begin = [], 0
        for line in text.split("\n"):
            for found in ENTITY.finditer(line) if marked or SIGNS.search(line) else ():
                kind = next(k for k in KINDS if found[k] is not None)
                part = next((p for p in ("value", "dialled") if found[p] is not None), kind)
                places.append((begin + found.start(part), begin + found.end(part), kind))
            begin += len(line) + 1
        if not PERSON_MARKS.isdisjoint(WORDS.findall(text)):
            places = _with_people(text, places)
        origin: dict[tuple[str, str], str] = {}
        out, spans, size, end = [], [], 0, 0
        for start, stop, kind in places:
            value = text[start:stop]
            new = getattr(self, kind)(value)
            if origin.setdefault((kind, new), value) != value:
                raise ValueError(f"two values of kind {kind} share a surrogate")
            out += [text[end:start], new]
            size += start - end + len(new)
            spans.append((kind, size - len(new), size))
            end = stop
        return "".join([*out, text[end:]]), spans


def _plain(word: str) -> str:
    """A word in capitals as it is written elsewhere; other words, and those that would not turn back, stay."""
    plain = word.title() if len(word) > 1 and word.isupper() else word
    return plain if plain.upper() == word else word


def _people(text: str) -> list[tuple[int, int]]:
    """Start and end of each name that a form of address, an introduction, a given name or a surname gives away."""
    found = [m.span("name") for m in INTRODUCED.finditer(text)]
    for run in NAMES.finditer(text):
        names = [(_plain(m[0]), *m.span()) for m in NAME.finditer(text, *run.span())]
        n = 0
        while n < len(names):
            last = n
            if names[n][0].split("-")[0] in ROW_OF:
                while last + 1 < len(names) and names[last + 1][0] in ROW_OF:
                    last += 1
                if last + 1 < len(names) and names[last + 1][0] not in NO_NAMES:
                    last += 1
            elif n + 1 < len(names) and names[n + 1][0] in SURNAMES and names[n][0] not in NO_NAMES and names[n][0] not in TITLES:
                last += 1
            is_person = last > n or names[n][0] in SURNAMES
            while is_person and last + 1 < len(names) and names[last + 1][0] in SURNAMES:
                last += 1
            if is_person:
                found.append((names[n][1], names[last][2]))
            n = last + 1
    return found


def _with_people(text: str, places: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """``places`` with those of people's names, and of each word of these names wherever the text repeats it."""
    people = _people(text)
    if not people:
        return places
    known = {_plain(m[0]) for start, end in people for m in NAME_WORD.finditer(text, start, end)}
    for m in NAME_WORD.finditer(text):
        word = _plain(m[0])
        if word in known:
            people.append(m.span())
        elif word[-1] in "sS" and word[:-1] in known:  # a genitive or plural
            people.append((m.start(), m.end() - 1))
    out, end = [], 0
    for start, stop, kind in sorted([*places, *((a, b, "person") for a, b in people)], key=lambda p: (p[0], p[2] == "person", -p[1])):
        if start >= end:
            out.append((start, stop, kind))
            end = stop
    return out


def _luhn(text: str) -> int:
    """Check sum of the digits modulo 10; 0 for a valid card number."""
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def _address_range(value: int) -> str:
    first, second = value >> 24, value >> 16 & 255
    if first == 10 or first == 192 and second == 168 or first == 172 and 16 <= second < 32:
        return f"private {first}"
    if first in (0, 127) or first >= 224:
        return f"special {first}"
    return "public"


def replace_personal_data(text: Column, key: bytes) -> Column:
    """Struct (text, entities) for whole texts; null stays null with no entities.

    ``entities`` lists kind, start and end (characters of the new text) in order.
    """

    @F.pandas_udf("text string, entities array<struct<kind:string,start:int,end:int>>")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        surrogates = Surrogates(key)
        for texts in batches:
            rows = [(None, []) if t is None else surrogates.replace(t) for t in texts]
            yield pd.DataFrame(
                {
                    "text": pd.Series([r[0] for r in rows], dtype=object),
                    "entities": pd.Series([[dict(kind=k, start=a, end=b) for k, a, b in r[1]] for r in rows], dtype=object),
                }
            )

    return replace(text)
