"""Column expressions shared by the operators; all run inside the JVM."""

from tarmac.functions.calendar import epoch_seconds, iso_date, season
from tarmac.functions.codes import clean_code, category_text
from tarmac.functions.numbers import lenient_int
from tarmac.functions.hashing import md5_train_flag, seeded_uniform

__all__ = [
    "lenient_int", "season", "iso_date", "epoch_seconds", "clean_code",
    "category_text", "md5_train_flag", "seeded_uniform",
]
