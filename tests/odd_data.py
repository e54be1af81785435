"""Generate small datasets dominated by edge-case values, duplicates, ties and orphaned foreign keys.

All values, including the deliberately malformed ones, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.samples import (
    ANSWERS,
    FACT,
    LANDING,
    MUNICIPALITIES,
    PAYMENTS,
    POPULATION,
    RESENT,
    SLICES,
    STATES,
)

_DATASET_SCHEMAS = {
    "benefit_payments": PAYMENTS,
    "resent_payments": RESENT,
    "reduced_slices": SLICES,
    "fact_history": FACT,
    "landing_files": LANDING,
    "dim_municipalities": MUNICIPALITIES,
    "dim_population": POPULATION,
    "dim_states": STATES,
    "declared_genders": ANSWERS,
}

_MONTHS = [202512, 202601, 202603, 202606, 202607, 202608] * 4 + [
    None,
    0,
    202613,
    189912,
    299912,
]
_STORED_MONTHS = [202505, 202507, 202512, 202601, 202602, 202605, 202607] * 3 + [
    None,
    -1,
    202613,
]
_TEXT_MONTHS = ["202601", " 202607 ", "202609"] * 6 + [
    None,
    "",
    "07/2026",
    "2026-07",
    "+202607",
    "202607\n",
]
_CODES = ["7001"] * 12 + [
    "0643",
    "643",
    " 643 ",
    "12",
    "13",
    "5555",
    "999999999",
    None,
] * 2
_CODES += ["", "12O4", "-5", "1234567890", "643\t", "٦٤٣", "643.0", "7.001", "7.000"]
_STATES = ["SP"] * 5 + ["BA", "BA", "sp", " SP", "ZZ", "", None]
_MUNICIPALITY_NAMES = [
    "ALFA",
    "Alfa ",
    "ALFO",
    "SAO JOAO",
    "SÃO JOÃO",
    "SA\u0303O\u00a0JOAO",
    "BETA",
    "GAMA",
    "X",
    "",
    None,
]
_IDS = (
    ["900"] * 12
    + [f"{number:03d}" for number in range(24)]
    + [" ", "1", "", "", None, None]
)
_NAMES = [
    "MARIA TESTE",
    " maria teste ",
    "MARÍA TESTE",
    "TAINÁ TESTE",
    "JOSE DA SILVA",
    "LUCA",
    "ANA\tPAULO",
]
_NAMES += [
    "ANA\u00a0LUZ",
    "ANA-LUZ TESTE",
    "ANA\n",
    "B" * 2500 + "A TESTE",
    "",
    "  ",
    None,
]
_AMOUNTS = [600.0] * 10 + [
    650.5,
    0.0,
    -0.0,
    -50.0,
    1.005,
    -1.005,
    2.675,
    0.0049995,
    0.0000015,
    750.123456789,
    None,
]
_AMOUNTS += [123456789012.345, 999999999999.99, 1e12, float("nan"), float("inf")]
_TEXT_AMOUNTS = [
    "600.00",
    "600",
    " 650.5 ",
    "-0.005",
    "0000000000000001.0049995",
    None,
] * 4
_TEXT_AMOUNTS += [
    "",
    "600,00",
    "1.050,00",
    "R$ 600.00",
    "1,234",
    "NaN",
    "1e3",
    ".5",
    "5.",
    "1000000000000",
]
_MONEY = [
    None,
    *map(
        Decimal,
        ["600.00"] * 5
        + ["690.24", "0.00", "-600.00", "0.01", "3125.00", "99999999999.99"],
    ),
]
_GENDERS = ["Feminino", "Masculino"] * 3 + [
    "FEMININO",
    " masculino ",
    "Outro",
    "",
    None,
]
_DATES = [date(2026, 7, 1), date(2026, 1, 1), date(2026, 7, 15), None]

_PATHS = {
    1: "detalhado/202606_a_fato.parquet",
    2: "detalhado/202607_a_fato.parquet",
    3: "detalhado/202607_b [1]_fato.parquet",
    4: "detalhado/mais fundo/202608_a_fato.parquet",
    5: "detalhado/copia_UNIFICADO.parquet",
    11: "reenvios/lote_20261019.PARQUET",
    12: "reenvios/revisão 100%/sem mês.parquet",
    13: "reenvios/limpo.parquet",
    21: "novos/202607_fato_redz.parquet",
    22: "novos/REDZ/{antigo}.parquet",
    23: "Dimensoes/202607_redz.parquet",
    31: "novos/notas_redz.txt",
    32: "dimXuf.parquet",
}
_HEADERS = {
    11: [
        "\ufeffMês Referência",
        " UF ",
        "Código-Município-SIAFI",
        "Nome\u00a0Município",
        "NIS Favorecido\t",
    ],
    23: [
        "Total Beneficiários",
        "Código Município SIAFI",
        "Cod_Municipio_Siafi",
        "MÊS REFERÊNCIA",
    ],
    31: [],
    32: ["UF", " uf\x1f", None, None, "", "Nº  Doc.", "ﬁm", "名"],
}
# Code -> (name, state, IBGE code, successor). Includes converging chains, cycles and a successor not in the registry.
_MUNICIPALITY_REGISTRY = {
    7001: ("São João", "SP", 1, None),
    643: ("Alfa", "SP", 2, 12),
    12: ("Beta", "SP", 2, 13),
    13: ("Beta", "SP", None, 7001),
    14: ("Gama", "BA", 3, 15),
    15: ("Gema", "BA", 4, 14),
    16: ("Alfa", "BA", 5, 14),
    17: ("Y", "XX", 6, 17),
    18: ("Z", "SP", 7, 404),
}


def write_empty_datasets(output_dir: Path) -> Path:
    """Write an empty Parquet file for each dataset."""
    for name, schema in _DATASET_SCHEMAS.items():
        schema.write(output_dir / f"{name}.parquet")
    return output_dir


def write_edge_case_datasets(output_dir: Path, seed: int = 0) -> Path:
    """Write each dataset with values sampled from the edge-case pools above."""
    rng = random.Random(seed)

    def generate_rows(n_rows: int, **value_pools: list) -> list[dict]:
        rows = [
            {name: rng.choice(pool) for name, pool in value_pools.items()}
            for _ in range(n_rows)
        ]
        return rows + rng.choices(rows, k=n_rows // 8)

    location_pools = {"state": _STATES, "place": _MUNICIPALITY_NAMES}
    beneficiary_pools = {"id": _IDS, "name": _NAMES}
    fact_pools = {
        "date": _DATES,
        "gender": _GENDERS,
        "count": [1, 2, 40, 0, -3, None],
        **location_pools,
    }
    tax_numbers = [f"***.{number:03d}.000-**" for number in range(300)] + [
        "",
        None,
    ] * 30
    payment_pools = {
        "month": _MONTHS,
        "owed": _MONTHS,
        "code": _CODES,
        "amount": _AMOUNTS,
    }
    payments = generate_rows(
        600,
        file=[1, 2, 3, 4, 5, 99],
        tax_number=tax_numbers,
        **payment_pools,
        **location_pools,
        **beneficiary_pools,
    )
    slice_pools = {
        "code": _CODES + [None] * 9,
        "other_code": _CODES,
        "paid": _AMOUNTS,
        "uplifted": _AMOUNTS,
    }
    stored_codes = [7001] * 4 + [643, 12, 14, 5555, None]
    timestamps = [
        datetime(2026, 1, 5),
        datetime(2026, 6, 30, 23, 59, 59),
        datetime(2026, 7, 1),
        datetime(2026, 8, 2),
    ]
    rows_by_dataset = {
        "benefit_payments": payments + [{**row, "file": 2} for row in payments[:30]],
        "resent_payments": [
            *generate_rows(
                200,
                file=[11, 12, 98],
                month=_TEXT_MONTHS,
                code=_CODES,
                amount=_TEXT_AMOUNTS,
                **location_pools,
                **beneficiary_pools,
            ),
            *generate_rows(
                20,
                file=[13],
                month=["202601", "202609"],
                code=["12", None],
                amount=["1.5", None],
                id=["new", "1"],
            ),
        ],
        "reduced_slices": generate_rows(
            200,
            file=[21, 22, 23, 97],
            layout=["full", "minimal", "Minimal"],
            month=_MONTHS,
            **slice_pools,
            **fact_pools,
        ),
        "fact_history": generate_rows(
            150,
            month=_STORED_MONTHS,
            code=stored_codes,
            paid=_MONEY,
            uplifted=_MONEY,
            **fact_pools,
        ),
        "landing_files": [
            {
                "file": file_id,
                "path": path,
                "arrived": timestamps[3] + timedelta(days=file_id // 3),
                "headers": _HEADERS.get(file_id),
            }
            for file_id, path in _PATHS.items()
        ],
        "dim_municipalities": [
            {
                "code": code,
                "place": municipality_name,
                "state": state,
                "statistical_code": ibge_code,
                "successor": successor,
            }
            for code, (
                municipality_name,
                state,
                ibge_code,
                successor,
            ) in _MUNICIPALITY_REGISTRY.items()
        ],
        "dim_population": generate_rows(
            16,
            statistical_code=[1, 2, 404],
            year=[2023, 2026, 2027],
            people=[900, 1000, 0, None],
            published=_DATES[:2],
        ),
        "dim_states": [{"state": "SP"}, {"state": "BA", "region": "Nordeste"}],
        "declared_genders": [
            {**row, "answer": answer_id}
            for answer_id, row in enumerate(
                generate_rows(
                    60, gender=_GENDERS, answered=timestamps, **beneficiary_pools
                )
            )
        ],
    }
    for name, schema in _DATASET_SCHEMAS.items():
        schema.write(output_dir / f"{name}.parquet", *rows_by_dataset[name])
    return output_dir
