"""Default model, vocabulary and pseudonymization key for the named queries and corpus pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from roadledger.llm.byte_bpe import Vocabulary
from roadledger.llm.convnet import Network
from roadledger.llm.quality import fit_quality_model, is_held_out
from roadledger.llm.tables import read_documents, read_labels, get_tokenizer_path

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.roadledger.pseudonym.secret"
PUBLIC_DEMO_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def train_default_quality_model(spark: SparkSession, data_dir: str) -> Network:
    """Train a quality model on the labelled documents in ``data_dir``, excluding held-out ones."""
    labels = read_labels(spark, data_dir).filter(~is_held_out())
    return fit_quality_model(read_documents(spark, data_dir), labels)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level BPE vocabulary."""
    return Vocabulary.from_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (key or PUBLIC_DEMO_KEY).encode()
