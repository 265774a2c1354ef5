"""Synthetic training data for the PII tagger, for use when no annotated text is available.

Synthetic names and credentials are inserted into corpus passages, so the tagger learns both their contexts and
what the corpus looks like without them. Each name appears once with a context cue; its other mentions have none.
Places and products are inserted the same way as negative examples, so only skip edges distinguish those mentions.
Some of each are lowercased or written in an uncased script, so that the tagger doesn't rely on capitalisation.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

Span = tuple[str, int, int]

GIVEN_NAMES = """Alice Ana Anna Carlos David Elena Emma Fatima Hans James Jane Jean John José Julia Laura Linda Luis
Maria Marie Mary Michael Mohammed Peter Pierre Priya Robert Sarah Sophie Thomas Wei Yuki""".split()
FAMILY_NAMES = """Brown Chen Doe Dubois Fischer García Johnson Jones Khan Kim López Martin Miller Moreau Müller Nguyen
Patel Rossi Schmidt Silva Smith Tanaka Taylor Weber Williams Wilson""".split()
# Names that are ordinary words in lower case.
AMBIGUOUS_NAMES = (
    "Baker Bill Brown Cook Green Hope Long Mark May Rose White Will Young".split()
)

# Phrase templates in English, German, French and Spanish, with {} as the placeholder for the inserted value.
PERSON_PHRASES = """My name is {}.|my name is {}|Mr. {}|Mrs. {}|Ms. {}|Mr {}|Dr. {}|Prof. {}|Dear {},|Name: {}|
Contact {} at|Please contact {}|Written by {}|Author: {}|Signed, {}|Regards, {}|Sincerely, {}|Patient {}|said {},|
{}, who was born|Herr {}|Frau {}|Mein Name ist {}.|Ich heiße {}.|Monsieur {}|Madame {}|Je m'appelle {}.|Nom : {}|
Señor {}|Señora {}|Me llamo {}.|Nombre: {}"""
NON_PERSON_PHRASES = """the city of {}|The train to {}|made in {}|the {} river|the {} License|on {} Street|the new {} model|
{} Inc.|{} GmbH|University of {}|Chapter 2: {}|Subject: {}|Title: {}|powered by {}|in der Stadt {}|la ville de {}|
la ciudad de {}|near {}|in {}|the {}"""
MENTION_PHRASES = """{}|{}|. {}|. {}|. {} was|. {} has|Later {}|and {}|with {}.|{}'s|for {},|Then {}|to {}|about {}|
{} is"""
SECRET_PHRASES = """password={}|password: {}|password = "{}"|Password: {}|The password is {}|passwd={}|pwd={}|token={}|
token = "{}"|token: {}|"token": "{}"|api_key={}|api_key = '{}'|API key: {}|secret={}|secret: "{}"|access_token={}|
SECRET_KEY={}|Authorization: Bearer {}|Passwort: {}|mot de passe : {}|contraseña: {}|my password is {}|
Your password is {}.|the password is {},|the password is "{}"|the token is {}"""
IDENTIFIER_PHRASES = """commit {}|sha256: {}|checksum={}|id={}|id = "{}"|order {}|model {}|version={}|ref: {}|file {}.txt"""
NON_PII_PHRASES = """Dear Sir or Madam,|Dear Customer,|Please contact Support|Contact Us|On Monday, 3 March 2021,|In May|
New York|United States|European Union|The Annual Report|It was|This is|We have|He said|She wrote|I think|However,|
They met|After that,|The password is required|Version 2.0|Figure 4|All Rights|General Public|Thank you."""
NON_SECRET_PHRASES = """The password is required|The password is incorrect|The password is not set|The password is wrong|
the password is too short|the token is valid|the password for the account|a secret plan|a token of thanks|
my name is on the list|Please contact us|contact me at|the patient was|she said that|Dear all,"""
# Prefixes of well-known API key formats, which can be recognised without context.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk_live_")


class _Script(NamedTuple):
    """An uncased script: its alphabet for random words, word separator and phrase templates."""

    letters: str
    space: str
    persons: str
    things: str
    mentions: str


UNCASED_SCRIPTS = (
    _Script(
        "".join(map(chr, range(0x4E00, 0x9FA6))),
        "",
        "我的名字是{}。|我的名字是{}，|我叫{}，|我叫{}。|姓名：{}|请联系{}先生|私の名前は{}です",
        "我住在{}。|这是{}，|开往{}的火车|我的书在{}。|标题：{}|これは{}です",
        "{}|，{}说|和{}一起|给{}的|。{}是|后来{}来了",
    ),
    _Script(
        "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
        " ",
        "اسمي {}|اسمي {}.|السيد {}|السيدة {}|الدكتور {}|الاسم: {}",
        "مدينة {}|في {}|شارع {}|شركة {}|العنوان: {}",
        "{}|مع {}|ثم {}|إلى {}|. {}",
    ),
    _Script(
        "कखगचजटडतदनपबमयरलवशसह",
        " ",
        "मेरा नाम {} है|मेरा नाम {} है।|श्री {}|श्रीमती {}|डॉ. {}|नाम: {}",
        "{} शहर में|यह {} है।|{} नदी|मेरा घर {} में है|विषय: {}",
        "{}|{} ने|{} को|और {}|फिर {}",
    ),
)


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` texts with their (kind, start, end) spans, cycling through `passages`.

    Passages that already contain a cue are skipped: they may hold real PII, which would be mislabelled as negative.
    """
    prefixes = [
        template.strip().partition("{}")[0]
        for template in f"{PERSON_PHRASES}|{SECRET_PHRASES}".split("|")
    ]
    cue_pattern = re.compile(
        "|".join(
            re.escape(prefix.lower()) for prefix in (*prefixes, *KEY_PREFIXES) if prefix
        )
    )
    passages = [
        passage for passage in passages if not cue_pattern.search(passage.lower())
    ]
    rng = random.Random(seed)
    for i in range(count):
        words = passages[i % len(passages)].split(" ") if passages else []
        insertions = list(_generate_insertions(rng))
        positions = sorted(rng.choices(range(len(words) + 1), k=len(insertions)))
        text, spans, prev_pos = "", [], 0
        for pos, (template, value, kind) in zip(positions, insertions):
            before, _, after = template.partition("{}")
            text += (
                " ".join([*words[prev_pos:pos], before])
                if pos > prev_pos
                else rng.choice([". ", "and "]) + before
            )
            spans += [(kind, len(text), len(text) + len(value))] if kind else []
            text, prev_pos = f"{text}{value}{after} ", pos
        yield (text + " ".join(words[prev_pos:])).rstrip(), spans


def _generate_insertions(rng: random.Random) -> Iterator[tuple[str, str, str | None]]:
    """Yield the (template, value, kind) insertions for one example. The kind is None for non-PII values."""

    def sample_template(templates: str) -> str:
        return rng.choice(templates.split("|")).strip()

    for kind in rng.choices(["name", None], k=rng.randint(0, 3)):
        # Family names also occur in street and company names.
        name_lists = (GIVEN_NAMES if kind else FAMILY_NAMES, FAMILY_NAMES)[
            rng.random() < 0.3 :
        ]
        parts = [
            rng.choice(names) if rng.random() < 0.3 else _random_word(rng)
            for names in name_lists
        ]
        cue = sample_template(PERSON_PHRASES if kind else NON_PERSON_PHRASES)
        # Lowercase full names more often: without capitals, only the cue shows that a name spans several tokens.
        if rng.random() < (0.4 if len(parts) > 1 else 0.15):
            cue, parts = rng.choice([cue, cue.lower()]), [
                part.lower() for part in parts
            ]
        mentions = []
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
            mention = rng.choice([*parts, " ".join(parts)])
            (case_fn,) = rng.choices([str, str.upper, str.lower], [0.75, 0.1, 0.15])
            mentions.append((sample_template(MENTION_PHRASES), case_fn(mention), kind))
        mentions.insert(
            rng.choice([0, rng.randint(0, len(mentions))]), (cue, " ".join(parts), kind)
        )
        yield from mentions
    if rng.random() < 0.8:
        script = rng.choice(UNCASED_SCRIPTS)
        kind = rng.choice(["name", None])
        value = _random_uncased_words(
            rng, script, 2 - (rng.random() < 0.15) + (not script.space)
        )
        for templates in [
            script.persons if kind else script.things,
            *[script.mentions] * rng.randint(0, 2),
        ]:
            before, after = (
                _random_uncased_words(rng, script, rng.randint(0, 4)) for _ in range(2)
            )
            yield script.space.join(
                [before, sample_template(templates), after]
            ).strip(), value, kind
    if rng.random() < 0.1:
        value = rng.choice(AMBIGUOUS_NAMES)
        yield sample_template(PERSON_PHRASES), value, "name"
        yield from [
            (sample_template("{}|the {}|a {}"), value.lower(), None)
        ] * rng.choice([1, 2, 3, 10])
    if rng.random() < 0.1:
        yield sample_template(NON_SECRET_PHRASES), "", None
    # Negative examples: repetition alone, whether scattered or consecutive, doesn't make a word a name.
    if rng.random() < 0.3:
        value = _random_word(rng).lower()
        yield from (
            (rng.choice(["{}", sample_template(MENTION_PHRASES)]), value, None)
            for _ in range(rng.randint(2, 6))
        )
    if rng.random() < 0.1:
        repeated_words = [_random_word(rng)] * rng.randint(2, 9)
        yield sample_template(MENTION_PHRASES), rng.choice([" ", ", ", ". "]).join(
            repeated_words
        ), None
    for _ in range(rng.randint(0, 2)):
        yield rng.choice(
            [
                (sample_template(NON_PII_PHRASES), "", None),
                (sample_template(MENTION_PHRASES), _random_word(rng), None),
            ]
        )
        yield "{}", _random_text(
            rng, string.digits, rng.choice([1, 2, 3, 4, 6, 10, 16])
        ), None
    kind, value = rng.choice(["secret", None]), _random_identifier(rng)
    if rng.random() < 0.7:
        yield sample_template(
            SECRET_PHRASES if kind else IDENTIFIER_PHRASES
        ), value, kind
        if rng.random() < 0.3:
            yield sample_template(MENTION_PHRASES), value, kind
    elif kind:
        yield "{}", _random_api_key(rng), kind


def _random_word(rng: random.Random) -> str:
    syllables = (
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )
    return (
        "".join(syllables) + rng.choice(["", "n", "r", "l", "t", "ck", "th", "ng"])
    ).title()


def _random_uncased_words(rng: random.Random, script: _Script, count: int) -> str:
    lengths = (rng.randint(2, 6) if script.space else 1 for _ in range(count))
    return script.space.join(
        _random_text(rng, script.letters, length) for length in lengths
    )


def _random_identifier(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return "".join(_random_word(rng) for _ in range(rng.randint(1, 2))).lower()
    if rng.random() < 0.25:
        return rng.choice([str.lower, str.title])(_random_word(rng)) + str(
            rng.randrange(10 ** rng.randint(1, 4))
        )
    alphabet = rng.choice([string.hexdigits[:16], string.ascii_letters + string.digits])
    return _random_text(rng, alphabet, rng.choice([8, 10, 12, 16, 20, 24, 32, 40, 64]))


def _random_api_key(rng: random.Random) -> str:
    prefix = rng.choice(KEY_PREFIXES)
    if prefix.isupper():
        return prefix + _random_text(rng, string.ascii_uppercase + "234567", 16)
    return prefix + _random_text(rng, string.ascii_letters + string.digits, 35)


def _random_text(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
