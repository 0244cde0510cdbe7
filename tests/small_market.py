"""Synthetic dataset of a few companies over three quarters, small enough to verify by hand."""

from tests.support import write_tree, make_zip

REGISTRY_CSV = """Data_Registro;Registro_Operadora;CNPJ;Razao_Social;Nome_Fantasia;Modalidade;UF
2001-01-01;000101;11.222.333/0001-81;ALFA ANTIGA;Alfa;Cooperativa;MG
2002-01-01;101;11.222.333/0001-81;ALFA SAÚDE;Alfa;Cooperativa;SP
2003-01-01;202;01.234.567/0001-95;FUNDAÇÃO BETA;Beta;Autogestão;SP
2004-01-01;303;11.222.333/0001-80;GAMA;Gama;Seguradora;RJ
2005-01-01;404;ISENTO;DELTA;Delta;Filantropia;
2006-01-01;505;;ÉPSILON;Épsilon;Cooperativa;MG
2007-01-01;606;11.111.111/1111-11;ZETA;Zeta;Cooperativa;BA
"""
FIRST_QUARTER_CSV = """REG_ANS;DESCRICAO;VL_SALDO_FINAL
000101; Eventos conhecidos ;1.000,00
101;sinistros a liquidar;1000.00
101;Receita de contraprestações;9.999,99
202;EVENTOS;1.000,00
303;EVENTOS;5.000,00
999;EVENTOS;3.000,00
"""
SECOND_QUARTER_CSV = """REG_ANS;DESCRICAO;VL_SALDO_FINAL
101;Provisão de eventos;3.000,00
202;Recuperação de sinistros;-500,00
303;EVENTOS;abc
404;EVENTOS;500,00
505;EVENTOS;750,00
505;EVENTOS;1,00;one field too many
"""
THIRD_QUARTER_CSV = """VL_SALDO_FINAL;DESCRICAO;REG_ANS
5.000,00;EVENTOS;101
2.000,00;EVENTOS;202
4.000,00;EVENTOS;303
5.000,00;EVENTOS;999
"""
ARCHIVES = {
    "2025_1T2025/a.zip": make_zip({"a.csv": FIRST_QUARTER_CSV}),
    "2025_2T2025/a.zip": make_zip({"a.csv": SECOND_QUARTER_CSV.encode("latin-1")}),
    "2025_3T2025/a.zip": make_zip(
        {"a.csv": THIRD_QUARTER_CSV, "fields.csv": "REG_ANS;TYPE\n"}
    ),
    "2025_4T2025/a.zip": b"not a ZIP",
}

SUMMARY_CSV = """RAZAO_SOCIAL;UF;TOTAL_DESPESAS;MEDIA_TRIMESTRAL;DESVIO_PADRAO;QTD_LANCAMENTOS
ALFA SAÚDE;SP;10000.00;2500.00;1914.85;4
GAMA;RJ;9000.00;3000.00;2645.75;3
FUNDAÇÃO BETA;SP;2500.00;833.33;1258.31;3
ÉPSILON;MG;750.00;750.00;0.00;1
"""
TAX_STATUSES = [
    ("valid", 7, 2),
    ("bad_check_digit", 3, 1),
    ("bad_format", 1, 1),
    ("missing", 3, 2),
]
REPORT_LINES = [
    ("top_growth", 1, "101", "ALFA SAÚDE", 150.0),
    ("top_growth", 2, "999", None, 66.67),
    ("top_growth", 3, "303", "GAMA", -20.0),
    ("top_states", 1, "SP", None, 12500.0),
    ("top_states", 2, "RJ", None, 9000.0),
    ("top_states", 3, "MG", None, 750.0),
    ("consistent_count", 1, None, None, 2.0),
]


def write_inputs(base_dir):
    """Write the archives and registry files, and return the raw zone and registry paths."""
    registry_files = {
        "registry.csv": REGISTRY_CSV.encode("latin-1"),
        "notes.csv": b"REGISTRO;NOTE\n101;x\n",
    }
    return write_tree(base_dir / "raw", ARCHIVES), write_tree(
        base_dir / "published", registry_files
    )
