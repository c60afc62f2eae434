"""Run one corpus job from the command line: ``python -m wardlens.llm JOB DATA_DIR [--out-dir FOLDER]``."""

from wardlens.__main__ import main
from wardlens.llm import (
    conversation_repair,
    decontamination,
    fingerprints,
    jaccard_join,
    language_id,
    language_model,
    line_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    suffix_dedup,
    whitening,
)

JOB_MODULES = (
    conversation_repair,
    decontamination,
    fingerprints,
    jaccard_join,
    language_id,
    language_model,
    line_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    suffix_dedup,
    whitening,
)

if __name__ == "__main__":
    main(modules=JOB_MODULES)
