"""Default training data for the PII model: synthetic entities and hard negatives mixed with words from the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from frayscan.llm.pii_features import GIVEN_NAMES, NAME_CUES, TITLES, luhn_sum
from frayscan.llm.specimens import TemplateFiller, sample_vocabulary
from frayscan.session import configure_session

_MONTHS = "January February March April May June July August September October November December".split()

# Maps each entity kind to its value templates and the templates for cues that may precede it.
_ENTITY_TEMPLATES = {
    "email": (
        [
            "{word}{.|_|-|}{word}@{word}.{com|org|net|de|fr|es|co.uk}",
            "{word}{.|}{digit:1-4}@{word}{digit:0-1}.{word}.{com|org|net}",
            "{word}{ [at] |[at]| (at) |(at)}{word}{.| [dot] |[dot]| (dot) | dot }{com|org|net|de}",
            "{word}.{word}{ [at] |[at]| (at) }{word}{.| [dot] }{com|org|net|de}",
            "{word} at {word} dot {com|org|net}",
        ],
        ["", "", "{email|mail|contact|write to}{:|} "],
    ),
    "ip": (
        [
            "{number:1-255}.{number:0-255}.{number:0-255}.{number:0-255}",
            "{number:1-255}.{number:0-20}.{number:0-20}.{number:0-255}",
            "2001:{hex:3-4}:{hex:4}:{hex:4}:{hex:4}:{hex:4}:{hex:4}:{hex:4}",
            "{2001:db8|fe80}::{hex:1-4}:{hex:3-4}",
        ],
        ["", "", "{IP|host|from|client}{:|} "],
    ),
    "card": (
        [
            "{digit:16}",
            "{digit:4} {digit:4} {digit:4} {digit:4}",
            "{digit:4}-{digit:4}-{digit:4}-{digit:4}",
        ],
        ["", "", "{card|Visa|carte|Karte|tarjeta}{:|} "],
    ),
    "phone": (
        [
            "{+1 |}({digit:3}) {digit:3}-{digit:4}",
            "{digit:3}-{digit:3}-{digit:4}",
            "{digit:3}.{digit:3}.{digit:4}",
            "+{digit:1-2} {digit:2-3} {digit:3-4} {digit:4}",
            "0{digit:1} {digit:2} {digit:2} {digit:2} {digit:2}",
            "0{digit:2-4}{ |/}{digit:6-8}",
        ],
        ["", "{phone|call|Tel.|mobile|fax}{:|} "],
    ),
    "ssn": (["{digit:3}-{digit:2}-{digit:4}"], ["", "{SSN|social security}{:|} "]),
    "iban": (
        ["{DE|ES|FR}{digit:2} {digit:4} {digit:4} {digit:4} {digit:4} {digit:2-4}"],
        ["", "{IBAN|account}{:|} "],
    ),
    "birthdate": (
        [
            "{number:1-28}/{number:1-12}/{number:1930-2015}",
            "{number:1930-2015}-{digit:2}-{digit:2}",
            "{number:1-28} {month} {number:1930-2015}",
        ],
        ["{born|DOB|date of birth|birthday|geboren}{:|} "],
    ),
    "address": (
        [
            "{number:1-2000} {Word} {Street|Road|Avenue|Lane|Drive}",
            "{number:1-99} {Word} {Word} {Street|Road|Avenue|Lane|Drive}",
            "{number:1-200} {rue|avenue|boulevard} {Word}",
        ],
        ["", "{at|address:|to} "],
    ),
    "person": (
        ["{name} {Word}", "{name} {Word}", "{name} {upper:1}. {Word}"],
        ["", "", "{by|from|Dear|name is} "],
    ),
}
_TITLED_PERSON_TEMPLATES = (
    ["{Word}", "{name} {Word}", "{Word} {Word}"],
    ["{title}{.|} ", "{title}{.|} ", "my name is "],
)
_INTRODUCED_PERSON_TEMPLATES = (
    [
        "{Word} {Word}",
        "{Word} {Word}",
        "{WORD} {WORD}",
        "{Word} {upper:1}. {Word}",
        "{Word}{ |-}{Word} {Word}",
    ],
    ["{cue} ", "{cue} ", "{cue}: "],
)
_ENTITY_CASES = [
    *_ENTITY_TEMPLATES.items(),
    ("person", _TITLED_PERSON_TEMPLATES),
    ("person", _INTRODUCED_PERSON_TEMPLATES),
]

# Strings that contain digits, at signs or uppercase letters but are not PII.
_HARD_NEGATIVE_TEMPLATES = [
    "{number:0-2030}",
    "{number:1-999}{.|,}{digit:1-3}{%| km| EUR|}",
    "{$|}{number:1-999},{digit:3},{digit:3}",
    "{Version|version|v|release|section} {number:0-12}{.|}",
    "{Word} {Word}, {Version|version} {number:0-12}.{number:0-30}",
    "{WORD} {upper:2}-{upper:2} {number:1-9}.{number:0-9}",
    "{number:0-12}.{number:0-30}.{number:0-999}",
    "{number:1-20}.{number:0-9}.{number:256-20000}.{number:0-2000}",
    "{on|since|until|dated|} {number:1-28}/{number:1-12}/{number:1990-2030}",
    "{on|since|until|dated|} {number:1990-2030}-{digit:2}-{digit:2}",
    "{on|since|until|dated|} {number:1-28} {month} {number:1990-2030}",
    "{number:0-23}:{digit:2}{:00|:30|}",
    "{number:1800-2020}-{number:1900-2030}",
    "{order|invoice|ticket|serial|tracking}{:| #|} {digit:5-16}",
    "ISBN 978-{digit:1}-{digit:2-4}-{digit:4-6}-{digit:1}",
    "{number:1-99} {number:1-999} {number:1-99} {number:1-999}",
    "{number:1-500} {Word} {word}",
    "{number:1-500} {Word} {Word}",
    '{word} = "{hex:8-40}"',
    "@{word}",
    "{number:1-20} @ {number:1-99}.{digit:2}",
    "{word} dot {word}",
    "{word}{digit:1-3}",
    "{Word} {Word}",
    "{WORD} {WORD}{,|.|} {WORD} {WORD} {WORD}",
]

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


def generate_synthetic_examples(docs: DataFrame, n_examples: int = 6000) -> DataFrame:
    """Generate `text` and `spans` rows for `train_pii_model`, using a vocabulary sampled from `docs`."""
    spark = configure_session(docs.sparkSession)
    word_lists = {
        "word": sample_vocabulary(docs),
        "name": GIVEN_NAMES,
        "title": TITLES,
        "cue": NAME_CUES,
        "month": _MONTHS,
    }

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_example(TemplateFiller(seed, word_lists))
                    for seed in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, pa.list_(_SPAN_TYPE))}
            )

    return spark.range(n_examples).mapInArrow(
        generate_batches,
        "text string, spans array<struct<kind string, start int, end int>>",
    )


def _generate_example(
    generator: TemplateFiller,
) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = _generate_filler_text(generator), []
    for _ in range(generator.random.randint(1, 2)):
        if generator.random.random() < 0.45:
            text += generator.fill(_HARD_NEGATIVE_TEMPLATES).strip()
        else:
            kind, (value_templates, cue_templates) = generator.random.choice(
                _ENTITY_CASES
            )
            text = text + generator.fill(cue_templates)
            value = generator.fill(value_templates)
            # Set a valid Luhn check digit on only half of the card numbers, since a mistyped number is still PII.
            if kind == "card" and generator.random.random() < 0.5:
                value = value[:-1] + str(
                    -luhn_sum("".join(filter(str.isdigit, value[:-1])) + "0") % 10
                )
            spans.append((kind, len(text), len(text) + len(value)))
            text += value
        allow_uppercase = not spans or spans[-1][0] != "person"
        text += generator.fill(
            [" ", " ", " ", " ", ", ", ". ", ".\n", "\n", "{!|?|)|;| ###} ", " | "]
        )
        text += (
            _generate_filler_text(generator)
            if allow_uppercase
            else _generate_filler_text(generator).lower()
        )
    return text.rstrip(), spans


def _generate_filler_text(generator: TemplateFiller) -> str:
    templates = ["{word} "] * 8 + ["{word}{,|.|:} ", "{Word} ", "{word}.\n"]
    return "".join(
        generator.fill(templates) for _ in range(generator.random.randint(0, 4))
    )
