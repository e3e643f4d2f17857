"""Column names and types of the trusted tables and the delivery report."""

from __future__ import annotations

ZONE_RAW = "raw-data"
ZONE_TRUSTED = "trust-data"
ZONE_DELIVERY = "delivery-data"

BANKS = "bancos"
EMPLOYERS = "empregados"
COMPLAINTS = "reclamacoes"

# Raw file patterns per dataset, relative to the landing root.
RAW_PATTERNS = {
    BANKS: f"{ZONE_RAW}/{BANKS}/*.tsv",
    EMPLOYERS: f"{ZONE_RAW}/{EMPLOYERS}/*.csv",
    COMPLAINTS: f"{ZONE_RAW}/{COMPLAINTS}/*.csv",
}

REPORT_TABLE = "JOINED_EMPREGADOS_BANCOS_RECLAMACOES"
REPORT_PATH = f"{ZONE_DELIVERY}/joined_data"

BANK_COLUMNS = ["SEGMENTO", "CNPJ", "NOME", "UF"]

EMPLOYER_COUNTS = ["REVIEWS_COUNT", "CULTURE_COUNT", "SALARIES_COUNT", "BENEFITS_COUNT"]
EMPLOYER_RATINGS = [
    "GERAL",
    "CULTURA_E_VALORES",
    "DIVERSIDADE_E_INCLUSAO",
    "QUALIDADE_DE_VIDA",
    "ALTA_LIDERANCA",
    "REMUNERACAO_E_BENEFICIOS",
    "OPORTUNIDADES_DE_CARREIRA",
    "RECOMENDAM_PARA_OUTRAS_PESSOAS",
    "PERSPECTIVA_POSITIVA_DA_EMPRESA",
    "MATCH_PERCENT",
]
# The 21 employer columns carried into the report, in report order.
EMPLOYER_PAYLOAD = [
    "EMPLOYER_NAME",
    *EMPLOYER_COUNTS,
    "EMPLOYERWEBSITE",
    "EMPLOYERHEADQUARTERS",
    "EMPLOYERFOUNDED",
    "EMPLOYERINDUSTRY",
    "EMPLOYERREVENUE",
    "URL",
    *EMPLOYER_RATINGS,
]
EMPLOYER_KEYS = ["CNPJ", "SEGMENTO", "NOME"]
# Declared types of the trusted employer table; every other column is text.
EMPLOYER_TYPES = {**{c: "long" for c in EMPLOYER_COUNTS}, "EMPLOYERFOUNDED": "double", **{c: "double" for c in EMPLOYER_RATINGS}}

CUSTOMER_COUNTS = [
    "QUANTIDADE_TOTAL_DE_CLIENTES_CCS_E_SCR",
    "QUANTIDADE_DE_CLIENTES_CCS",
    "QUANTIDADE_DE_CLIENTES_SCR",
]
COMPLAINT_COLUMNS = [
    "ANO",
    "TRIMESTRE",
    "CATEGORIA",
    "TIPO",
    "CNPJ_IF",
    "INSTITUICAO_FINANCEIRA",
    "INDICE",
    "QUANTIDADE_DE_RECLAMACOES_REGULADAS_PROCEDENTES",
    "QUANTIDADE_DE_RECLAMACOES_REGULADAS_OUTRAS",
    "QUANTIDADE_DE_RECLAMACOES_NAO_REGULADAS",
    "QUANTIDADE_TOTAL_DE_RECLAMACOES",
    *CUSTOMER_COUNTS,
    "OBSERVACAO",
]
# The 13 complaint columns carried into the report, in report order.
COMPLAINT_PAYLOAD = [c for c in COMPLAINT_COLUMNS if c not in ("CNPJ_IF", "OBSERVACAO")]

MATCHED_COLUMNS = ["SEGMENTO", "CNPJ", "NOME", *EMPLOYER_PAYLOAD]

# Published types of the 37 report columns.
REPORT_TYPES: list[tuple[str, str]] = (
    [("SEGMENTO", "string"), ("CNPJ", "string"), ("NOME", "string"), ("EMPLOYER_NAME", "string")]
    + [(c, "long") for c in EMPLOYER_COUNTS]
    + [("EMPLOYERWEBSITE", "string"), ("EMPLOYERHEADQUARTERS", "string"), ("EMPLOYERFOUNDED", "long")]
    + [("EMPLOYERINDUSTRY", "string"), ("EMPLOYERREVENUE", "string"), ("URL", "string")]
    + [(c, "double") for c in EMPLOYER_RATINGS]
    + [("ANO", "long"), ("TRIMESTRE", "string"), ("CATEGORIA", "string"), ("TIPO", "string")]
    + [("INSTITUICAO_FINANCEIRA", "string"), ("INDICE", "string")]
    + [(c, "long") for c in COMPLAINT_COLUMNS[7:11]]
    + [(c, "long") for c in CUSTOMER_COUNTS]
)
REPORT_COLUMNS = [name for name, _ in REPORT_TYPES]
