"""Language identification with a byte-level bidirectional GRU."""

from fitloom.llm.language.identify import (
    UNDETERMINED,
    LanguageModel,
    LanguageSetting,
    fit_language_model,
    identify_language,
    keep_identified,
)

__all__ = [
    "UNDETERMINED",
    "LanguageModel",
    "LanguageSetting",
    "fit_language_model",
    "identify_language",
    "keep_identified",
]
