"""Generate labelled PII examples for an unlabelled corpus by inserting synthetic values into text.

PII values and hard negatives share formats, and appear both with and without a context cue, so a
model has to use both format and context. All values are synthetic; none is real personal data.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarker.llm.tables import bounded_sample, select_texts
from milemarker.operators.frames import create_local_dataframe

NUM_EXAMPLES = 6000
MAX_SNIPPETS = 500

# Template placeholders: # is a digit, ~ a word, % a hexadecimal group, ! a Luhn check digit and ??
# the IBAN check digits. Alternatives are separated by |; an empty cue yields a value with no cue.
_PHONE_CUES = "Tel.|phone:|call me on|Telefon|mobile|téléphone|teléfono|fax"
_EMAIL_CUES = "e-mail:|write to|contact|courriel|correo"
_REFERENCE_CUES = "order|invoice no.|serial|tracking|ref|SKU|Rechnung|commande"
_BARE_NUMBER_TEMPLATES = (
    "#######|########|#########|##########|###########|#############|### ### ###"
)
_CARD_NUMBER_TEMPLATES = "################|#### #### #### ####|####-####-####-####"
_DATE_TEMPLATES = "1#.0#.19##|0#/2#/19##|19##-0#-1#|#/#/200#"

# Each entry is (PII kind or None for a hard negative, context cues, value templates).
SCENARIOS = (
    (
        "loose_email",
        f"||{_EMAIL_CUES}",
        "~é~@~.fr|~.~ü~@~.de|ñ~.##@~.~.com|~@~.org|~.##@~#.~.com",
    ),
    (None, "|ssh|install|follow", "~@localhost|~@~|~@#.#.#|~@#x|##@##"),
    (
        "spelled_email",
        f"||{_EMAIL_CUES}",
        "~ [at] ~ [dot] com|~(at)~.org|~.~ at ~ dot net",
    ),
    (None, "|visit us|available", "~ at ~.com|~ at www.~.org|~ at #.##|~ at ~.~"),
    ("local_phone", f"|||{_PHONE_CUES}", "(###) ###-####|###-###-####|###.###.####"),
    (
        "local_phone",
        f"|{_PHONE_CUES}",
        "0# ## ## ## ##|0### #######|(0##) #### ####|0###/######",
    ),
    (
        "local_phone",
        _PHONE_CUES,
        "###-####|##########|0##########|### ### ###|#########",
    ),
    (
        None,
        _REFERENCE_CUES,
        f"{_BARE_NUMBER_TEMPLATES}|###-###-####|###-##-####|0### #######",
    ),
    (None, "", _BARE_NUMBER_TEMPLATES),
    (
        None,
        "|ISBN|version|pages",
        "978-#-###-#####-#|##.#.####.###|19##-20##|###-####|#.#######",
    ),
    (
        None,
        "|total",
        "# ### ### EUR|######### bytes|##.###.### views|## ## ## ##|9##.###.##.###",
    ),
    (
        "loose_card",
        "||card|Visa",
        "4###.####.####.###!|5### #### #### ###!|4##############!",
    ),
    (
        "loose_card",
        "card no.|Visa|Mastercard|Kreditkarte|carte|tarjeta",
        _CARD_NUMBER_TEMPLATES,
    ),
    (None, f"|||||{_REFERENCE_CUES}", _CARD_NUMBER_TEMPLATES),
    ("national_id", "||SSN|social security no.|tax id", "###-##-####"),
    (
        "national_id",
        "SSN:|social security|passport|Ausweis|DNI",
        "#########|### ## ####",
    ),
    (
        "iban",
        "||IBAN|account|Konto",
        "DE?? #### #### #### #### ##|GB??BANK##############",
    ),
    (
        "iban",
        "IBAN:|bank|compte|cuenta",
        "ES## #### #### #### #### ####|NL##BANK##########",
    ),
    (
        None,
        f"|||{_REFERENCE_CUES}",
        "AB##CDEF####|XK##########|FA##E#B###C#D###A#|QZ## #### ####",
    ),
    ("ipv6", "|from|client|address", "2001:db8:%:%:%:%:%:%|2001:db8::%|fe80::%:%:%:%"),
    (None, "|at|ratio", "1#:3#:2#|#:#:#|0#:1#:2#:###|a::b|::"),
    (
        "birth_date",
        "born|born on|date of birth:|DOB|geboren am|née le|nacido el",
        _DATE_TEMPLATES,
    ),
    (None, "|||published|on|updated|am|le", _DATE_TEMPLATES),
)

_LABELLED_SCHEMA = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"


def generate_synthetic_examples(
    docs: DataFrame, examples: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate short texts with labelled ``spans``, using words from up to ``MAX_SNIPPETS`` docs."""
    truncated_docs = select_texts(docs).withColumn("text", F.left("text", F.lit(200)))
    sample_key = F.xxhash64("doc_id", "text", F.lit(seed))
    snippets = bounded_sample(truncated_docs, sample_key, MAX_SNIPPETS).collect()
    # Use only alphabetic words, so that no real PII value leaks into the examples unlabelled.
    words = [
        word
        for _, text in snippets
        for word in text.split()
        if word.strip(".,").isalpha()
    ]
    rng, rows = random.Random(seed), []
    for doc_id in range(examples):
        kind, cues, templates = SCENARIOS[doc_id % len(SCENARIOS)]
        cue = rng.choice(cues.split("|"))
        value = _fill_template(rng.choice(templates.split("|")), rng)
        before, after = (
            rng.choices(words or ["text"], k=rng.randint(0, 4)) for _ in range(2)
        )
        prefix = "".join(f"{word} " for word in (*before, cue) if word)
        text = " ".join([prefix + value + rng.choice(["", "", ".", ","]), *after])
        span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
        rows.append((doc_id, text, [span] if kind else []))
    return create_local_dataframe(docs.sparkSession, rows, _LABELLED_SCHEMA)


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "%": lambda: f"{rng.getrandbits(16):x}",
    }
    value = re.sub("[#~%]", lambda match: generators[match[0]](), template)
    if value.endswith("!"):
        digits = map(int, reversed(re.findall(r"\d", value)))
        luhn_sum = sum(
            sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
        )
        return value.replace("!", str(-luhn_sum % 10))
    if "??" in value:
        rotated = f"{value[4:]}{value[:2]}00".replace(" ", "")
        numeric_iban = int("".join(str(int(character, 36)) for character in rotated))
        return value.replace("??", f"{98 - numeric_iban % 97:02}")
    return value
