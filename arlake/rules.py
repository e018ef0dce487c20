"""Business constants of the ledger, gathered in one frozen parameter object.

Every operator takes a ``rules`` argument defaulting to :data:`DEFAULT_RULES`,
so a deployment with other codes, texts or lists passes its own instance.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Production client; rows of any other client are test data.
    client: str = "310"
    # The real sales organisation and credit area.
    sales_org: str = "1100"
    credit_area: str = "1100"
    # Text of automatically identified deposits, and the bank-reference prefix.
    deposit_text: str = "Depósito identificado auto"
    bank_ref_prefix: str = "REFB"
    # Refund adjustments start with this text; refund matching tolerance.
    refund_text_prefix: str = "DEVOL"
    refund_tolerance: str = "1.00"
    # Cash accounts whose payments are not customer cash.
    excluded_accounts: tuple = ("1029900900", "1029900901")
    # Channels in scope for collections, and channels that are commercial at all.
    scope_channels: tuple = ("10", "40", "60")
    status_channels: tuple = ("10", "20", "40", "60")
    # Customer ids starting with these digits are not commercial customers.
    out_of_scope_id_prefixes: tuple = ("5", "6", "7", "9")
    # Customer types by name, credit label and tax id.
    gateway_name_prefixes: tuple = ("ZENTIKPAY", "VOLQRA")
    gateway_exact_names: tuple = ("ORBELPAGO SETTLEMENT",)
    marketplace_name_prefixes: tuple = ("TIANGUIX",)
    marketplace_name_parts: tuple = ("BAZAR EN LINEA",)
    subsidiary_label: str = "FILIAL"
    generic_tax_ids: tuple = ("GEN010101000", "GEX010101000")
    # Commercial status patterns.
    legal_route_prefix: str = "LG-"
    legal_region: str = "RGLEG"
    legal_name_part: str = "JURIDICO"
    inactive_route_prefix: str = "6"
    inactive_name_part: str = "INACTIVOS"
    # Partner function codes and their descriptions.
    role_names: tuple = (
        ("AG", "sold-to"), ("RE", "bill-to"), ("RG", "payer"), ("WE", "ship-to"),
        ("VE", "salesperson"), ("GR", "regional manager"), ("E1", "credit analyst"),
        ("E2", "telesales"), ("CC", "field collector"), ("ZP", "payment clerk"),
        ("Z1", "carrier 1"), ("Z2", "carrier 2"), ("Z3", "carrier 3"), ("Z4", "carrier 4"),
    )
    # Primary partner roles: salesperson, credit analyst, manager, field collector.
    primary_roles: tuple = (("VE", "salesperson"), ("E1", "analyst"), ("GR", "manager"),
                            ("CC", "field_collector"))
    # Collector list patterns.
    unassigned_key: str = "(UNASSIGNED)"
    unassigned_prefix: str = "POR ASIGNAR"
    extrajudicial_part: str = "GESTION EXTERNA"
    extrajudicial_exact: tuple = ("VENDEDOR RUTA DOSCIENTOS",)
    service_desk_prefix: str = "MESA DE"
    service_desk_part: str = "CUENTAS CLAVE"
    # Default holidays: (month, day, name).
    holidays: tuple = ((1, 1, "Año Nuevo"), (5, 1, "Día del Trabajo"),
                       (9, 16, "Independencia"), (12, 25, "Navidad"))
    # Spanish month names January..December and day names Sunday..Saturday.
    month_names: tuple = ("Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio",
                          "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre")
    day_names: tuple = ("Domingo", "Lunes", "Martes", "Miercoles", "Jueves", "Viernes",
                        "Sabado")
    # Weekday slot codes Monday..Friday of the daily budget profile.
    weekday_codes: tuple = ("LU", "MA", "MI", "JU", "VI")
    # History and calendar start; first versions are dated from here.
    history_start: dt.date = dt.date(2022, 1, 1)
    # Budget: cut-off business day, calibration months, minimum cell size.
    cutoff_business_day: int = 4
    lookback_months: int = 24
    min_rate_rows: int = 500
    # Cash account prefixes for the payments mart.
    bank_account_prefixes: tuple = ("10201", "10202", "10203")
    gateway_account_prefixes: tuple = ("10211",)
    # Reporting horizon in months.
    report_horizon_months: int = 36


DEFAULT_RULES = Rules()
