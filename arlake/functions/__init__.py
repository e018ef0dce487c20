"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from arlake.functions.columns import (customer_id, flag_x, int_of, latest_per_key,
                                      month_start, signed_credit, signed_debit, text,
                                      ymd_date)

__all__ = ["customer_id", "flag_x", "int_of", "latest_per_key", "month_start",
           "signed_credit", "signed_debit", "text", "ymd_date"]
