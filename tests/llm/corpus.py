"""Builders for small test corpora. All texts are synthetic."""

import random
import re

from tests.builders import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

_SYLLABLES = "an ber ch do é el fa gü in ko la me ñ or pa qui re st tion ul".split()


def generate_prose(seed, num_words=120, words_per_line=30):
    """Generate seeded random sentences with almost no repeated phrases."""
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        parts.append(
            word
            + (
                ".\n"
                if position % words_per_line == 0
                else ". " if position % 10 == 0 else " "
            )
        )
    return "".join(parts).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \x0b\x0c\r",
    "a",
    "Word word WORD",
    "  two  spaces   and\ttabs \n and a tail  ",
    "it's we'll I'D 'quoted' don't...",
    "ÉCOLE İstanbul ΣΟΦΟΣ straße é ́x",
    "no  break  wide　 next\u0085 line\x1c end",
    "日本語のテキスト。 😀👍🏽 \U0001d49c ﻿\x00 end",
    "a <|endoftext|> b  <|endoftext|><|startoftext|>c <|ENDOFTEXT|> <s> </s> <unk>",
    "12345 3.14 1,000 x2y #$%&*|<>",
    "a" * 1_001 + " " * 77 + "=" * 333 + "ab" * 400,
    generate_prose("long", 30_000),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def documents(spark, texts, ids=None, sources=None):
    rows = [
        {
            "doc_id": ids[index] if ids else index,
            "text": text,
            "lang": "en" if index % 3 else None,
            "source": sources[index] if sources else "web",
            "n_chars": None if text is None else len(text),
        }
        for index, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(2)


def write_corpus(df, output_dir, name="documents"):
    df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)
