"""Parameters of the tender ingestion: codes, formats, thresholds and names."""

from __future__ import annotations

from dataclasses import dataclass, field

# Procurement category codes whose tenders are ingested.  A tender id carries
# its code in the last '-'-separated part, but any occurrence counts.
CATEGORY_CODES = ("L1", "LE", "LP", "LQ", "LR", "CO", "B2", "H2", "I2")

# Date-time layouts found in the exports, tried in this order.  Only the
# letters y, M, d, H, m and s are pattern letters; everything else is literal.
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd-MM-yyyy HH:mm", "dd/MM/yyyy HH:mm:ss")

# Cell texts that the spreadsheet and CSV readers turn into nulls (the
# defaults of the common dataframe readers).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Texts that the quality profiles count as "blank" in a line column.
BLANK_TOKENS = ("", "NA", "N/A", "null", "None", "#N/A", "nan", "-")

# Tenders with more distinct product descriptions than this are flagged.
OVERSIZE_THRESHOLD = 30

# Detail-page link of a tender is this prefix followed by the tender id.
LINK_PREFIX = "https://compras-portal.example/ficha?idlicitacion="

# Export sheet: header on row 8, data in columns B..O.
SHEET_HEADER_ROW = 8
SHEET_FIRST_COL = "B"
SHEET_LAST_COL = "O"

# Sheet headers and the line fields they become.  The two blank headers and
# the columns mapped to acq_type, description and onu_code are not used by the
# tender record.
SHEET_HEADERS = {
    "Numero Adquisición": "id",
    "Tipo Adquisición": "acq_type",
    "Nombre Adquisición": "name",
    "Descripción": "description",
    "Organismo": "organism",
    "Región Compradora": "region",
    "Fecha Publicación": "publishDate",
    "Fecha Cierre": "closeDate",
    "Descripción del producto/servicio": "desc",
    "Código ONU": "onu_code",
    "Unidad de Medida": "unit",
    "Cantidad": "qty",
}

# Budget file headers and the fields they become.
BUDGET_HEADERS = {"IDLicitacion": "id", "Moneda": "currency", "MontoLicitacion": "budget"}

# Line columns that the tender record never uses.
UNUSED_LINE_COLUMNS = ("acq_type", "description", "onu_code")

# Suffixes of downloads that are still in progress.
PARTIAL_SUFFIXES = (".crdownload", ".part")

# Label of the portal button that starts the export download.
DOWNLOAD_LABEL = "Descargar"


@dataclass(frozen=True)
class TenderConfig:
    """Everything the tender build needs besides its input tables and window."""

    codes: tuple[str, ...] = CATEGORY_CODES
    date_formats: tuple[str, ...] = DATE_FORMATS
    oversize_threshold: int = OVERSIZE_THRESHOLD
    link_prefix: str = LINK_PREFIX
    null_tokens: tuple[str, ...] = field(default=NULL_TOKENS)
