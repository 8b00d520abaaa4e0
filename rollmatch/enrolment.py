"""Schema of the school enrolment register and the fields used to match pupils."""

from rollmatch.layout import TableSchema
from rollmatch.model import Field

# The register's text columns in export order, with their declared widths in characters.
TEXT_WIDTHS = {
    "unidade": 100,
    "cod": 35,
    "inep": 35,
    "modalidade": 36,
    "ano_ensino": 20,
    "turma": 15,
    "turno": 11,
    "matricula": 10,
    "nome": 120,
    "birth_date": 12,
    "sexo": 23,
    "m_name": 120,
    "p_name": 120,
    "definiciency": 23,
    "cartorio": 23,
    "certidao": 23,
    "livro": 23,
    "folha": 23,
    "nis": 23,
    "sus": 23,
    "cpf": 23,
    "natural1": 23,
    "raca": 23,
    "ingress": 23,
    "email": 35,
    "nome_social": None,
    "telephone": 23,
    "address": 123,
    "num": 23,
    "compl": 23,
    "bairro": 23,
    "cep": 23,
    "municipio": 23,
    "situacao": 23,
    "date_mov": 23,
}

NUMBER = "matricula"
CORE_FIELDS = ("nome", "birth_date", "sexo", "m_name")
REQUIRED_FIELDS = ("nome", "sexo")
REPORTED_FIELDS = (*CORE_FIELDS, "p_name")
NAME_FIELDS = ("nome", "m_name")
DOCUMENT_FIELDS = ("cpf", "nis", "sus")

_TEXT_COLUMNS = list(TEXT_WIDTHS)
PERSONAL_FIELDS = tuple(
    name
    for name in _TEXT_COLUMNS[_TEXT_COLUMNS.index("nome") :]
    if name != "nome_social"
)

ENROLMENT_SCHEMA = TableSchema(
    integers={"rec_no": "bigint", "ano": "int", "rpa": "int"},
    widths=TEXT_WIDTHS,
    nullified=tuple(name for name in PERSONAL_FIELDS if name != "sexo"),
    raw_only=("ano_ensino", "nome_social"),
    cleaned_to_text=("ano",),
)


def compared_field(name: str) -> Field:
    """Return the ``Field`` that defines how a model compares the given personal field."""
    return Field(
        name, "date" if name == "birth_date" else "text", name not in REQUIRED_FIELDS
    )
