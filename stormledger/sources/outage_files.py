"""Read and stage the yearly national service call and interruption files.

Each dataset has been published in two layouts. Both are conformed to one typed staging table,
filtered to the study's utility. Duplicates and anomalies are left for the model layer to clean.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, time
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.errors import LayoutError
from stormledger.functions.causes import CALL_SEPARATOR, INTERRUPTION_SEPARATOR
from stormledger.functions.columns import ColumnOrName, all_of, any_of
from stormledger.functions.numbers import finite, parse_number, parse_whole_number
from stormledger.functions.text import contains_any, concat_keeping_positions
from stormledger.functions.times import timestamp_ntz_lit
from stormledger.operators.frames import union_all
from stormledger.study import Study, filter_years
from stormledger.warehouse.tables import STAGING_CALLS, STAGING_INTERRUPTIONS, Table


@dataclass(frozen=True)
class CompositeField:
    """A staging string column built from several source columns.

    Null parts are left empty. A key with a null part becomes null instead, since a partial key
    would identify a different record.
    """

    columns: tuple[str, ...]
    separator: str
    is_key: bool = False

    def joined(self) -> Column:
        """Concatenate the source columns with the separator."""
        parts = [F.col(name).cast("string") for name in self.columns]
        text = concat_keeping_positions(parts, self.separator)
        return (
            F.when(all_of(map(F.isnotnull, self.columns)), text)
            if self.is_key
            else text
        )


@dataclass(frozen=True, eq=False)
class Layout:
    """Mapping from staging columns to source columns. Unmapped staging columns become null."""

    fields: Mapping[str, str | CompositeField]
    # Source types that differ from the staging type, keyed by staging column.
    published_types: Mapping[str, str] = field(default_factory=dict)

    def columns(self, table: Table) -> dict[str, str]:
        """Return the layout's source column names and types."""
        columns = {}
        for name, source in self.fields.items():
            if isinstance(source, CompositeField):
                columns.update(dict.fromkeys(source.columns, "string"))
            else:
                columns[source] = self.published_types.get(name, table.columns[name])
        return columns


@dataclass(frozen=True, eq=False)
class Dataset:
    """A dataset's staging table, its two layouts and the column that distinguishes them."""

    name: str
    table: Table
    old_layout: Layout
    new_layout: Layout
    new_layout_marker: str

    def layout_of(self, columns: Sequence[str]) -> Layout:
        """Detect the layout. Extra columns are ignored; missing ones raise ``LayoutError``."""
        found = set(map(_normalize_column_name, columns))
        layout = (
            self.new_layout
            if _normalize_column_name(self.new_layout_marker) in found
            else self.old_layout
        )
        missing = [
            name
            for name in layout.columns(self.table)
            if _normalize_column_name(name) not in found
        ]
        if missing:
            raise LayoutError(
                f"the {self.name} fit neither layout: missing {missing}, found {list(columns)}"
            )
        return layout

    def schema(self, layout: Layout) -> str:
        """Return a layout's schema as a DDL string."""
        return ", ".join(map(" ".join, layout.columns(self.table).items()))


# The source column names below match the published files.
_CAUSE_COLUMNS = (
    "dsc_fato_gerador_origem",
    "dsc_fato_gerador_tipo",
    "dsc_fato_gerador_causa",
    "dsc_fato_gerador_detalhe",
)

CALLS = Dataset(
    name="calls",
    table=STAGING_CALLS,
    new_layout_marker="cod_ocorrencia_emergencial",
    old_layout=Layout(
        {
            "file_year": "file_year",
            "published_on": "dat_geracao_conjunto_dados",
            "agent_name": "nom_agente",
            "agent_tax_id": "num_cpf_cnpj",
            "occurrence_no": "num_ocorrencia",
            "set_code": "ide_conj_und_consumidoras",
            "started_at": "dth_inicio_ocorrencia_aberta",
            "channel": "dsc_canal_atendimento",
            "ended_at": "dth_fim_ocorrencia_aberta",
            "cause_text": "dsc_ocorrencia_aberta",
            "interruption_ref": "dsc_num_interrupcao",
            "prep_min": "mda_preparo",
            "travel_min": "mda_deslocamento",
            "work_min": "mda_execucao",
            "vehicle": "num_veiculo",
            "municipality_code": "cod_ibge",
        }
    ),
    new_layout=Layout(
        {
            "file_year": "file_year",
            "published_on": "dat_geracao_conjunto_dados",
            "agent_name": "nom_agente",
            "agent_tax_id": "num_cnpj_distribuidora",
            "occurrence_no": "cod_ocorrencia_emergencial",
            "set_code": "cod_conj_unid_consumidora",
            "started_at": "dth_ini_ocorrencia",
            "channel": "dsc_forma_conhecimento",
            "ended_at": "dth_fim_ocorrencia",
            "cause_text": CompositeField(_CAUSE_COLUMNS, CALL_SEPARATOR),
            "interruption_ref": "dsc_interrupcao_associada",
            "prep_min": "num_tempo_preparacao",
            "travel_min": "num_tempo_deslocamento",
            "work_min": "num_tempo_execucao",
            "municipality_code": "cod_municipio_ibge",
        },
        dict.fromkeys(["prep_min", "travel_min", "work_min"], "string"),
    ),
)

INTERRUPTIONS = Dataset(
    name="interruptions",
    table=STAGING_INTERRUPTIONS,
    new_layout_marker="cod_interrupcao",
    old_layout=Layout(
        {
            "file_year": "file_year",
            "published_on": "dat_geracao_conjunto_dados",
            "set_code": "ide_conjunto_unidade_consumidora",
            "set_name": "dsc_conjunto_unidade_consumidora",
            "feeder": "dsc_alimentador_subestacao",
            "substation": "dsc_subestacao_distribuicao",
            "order_no": "num_ordem_interrupcao",
            "interruption_type": "dsc_tipo_interrupcao",
            "reason_code": "ide_motivo_interrupcao",
            "started_at": "dat_inicio_interrupcao",
            "ended_at": "dat_fim_interrupcao",
            "cause_text": "dsc_fato_gerador_interrupcao",
            "voltage": "num_nivel_tensao",
            "consumers": "num_unidade_consumidora",
            "set_consumers": "num_consumidor_conjunto",
            "report_year": "num_ano",
            "agent_name": "nom_agente_regulado",
            "agent_short_name": "sig_agente",
            "agent_tax_id": "num_cpf_cnpj",
        },
        {"voltage": "bigint"},
    ),
    new_layout=Layout(
        {
            "file_year": "file_year",
            "published_on": "dat_geracao_conjunto_dados",
            "set_code": "cod_conj_unidade_consumidora",
            "set_name": "dsc_conjunto_unidade_consumidora",
            "order_no": CompositeField(
                ("cod_ocorrencia", "cod_interrupcao"), "_", is_key=True
            ),
            "started_at": "dat_inicio_interrupcao",
            "ended_at": "dat_fim_interrupcao",
            "cause_text": CompositeField(_CAUSE_COLUMNS, INTERRUPTION_SEPARATOR),
            "voltage": "num_nivel_tensao",
            "consumers": "qtd_consumidores_afetados",
            "set_consumers": "qtd_consumidores_ativos",
            "report_year": "ano_competencia",
            "agent_name": "nom_agente",
            "agent_short_name": "sig_agente",
            "agent_tax_id": "num_cnpj_distribuidora",
        },
        dict.fromkeys(
            ["voltage", "consumers", "set_consumers", "report_year"], "string"
        ),
    ),
)

DATASETS = (CALLS, INTERRUPTIONS)


def read_yearly_file(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Read a source Parquet file for ``year`` without enforcing a schema."""
    raw_df = spark.read.parquet(path)
    if "file_year" in raw_df.columns:
        return filter_years(raw_df, [year])
    return raw_df.withColumn("file_year", F.lit(year))


def stage(raw_dfs: Iterable[DataFrame], dataset: Dataset, study: Study) -> DataFrame:
    """Build the study's staging rows from batch or streaming inputs in either layout."""
    conformed = union_all(conform(raw_df, dataset) for raw_df in raw_dfs)
    return conformed.filter(is_study_utility(study) & is_in_period(study))


def conform(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Rename and cast columns to the staging schema. Unparseable numbers become null.

    Column matching ignores case and underscores, so ``NomAgente`` matches ``nom_agente``.
    """
    df, layout = _match_layout(df, dataset)
    return df.select(*_staging_columns(df, layout, dataset.table)).toDF(
        *dataset.table.columns
    )


def conform_with_presence_flags(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Conform the rows and add a ``published`` struct flagging the fields populated in the source.

    A field is populated if any of its source columns is not null, empty or only plain spaces.
    """
    df, layout = _match_layout(df, dataset)
    string_cols = {name for name, data_type in df.dtypes if data_type == "string"}

    def is_populated(name: str) -> Column:
        source = layout.fields.get(name)
        if source is None:
            return F.lit(False)
        columns = source.columns if isinstance(source, CompositeField) else [source]
        checks = (
            F.trim(col) != "" if col in string_cols else F.isnotnull(col)
            for col in columns
        )
        return any_of(checks).eqNullSafe(True)

    target_columns = dataset.table.columns
    presence_flags = F.struct(
        *(is_populated(name).alias(name) for name in target_columns)
    )
    values = _staging_columns(df, layout, dataset.table)
    return df.select(*values, presence_flags).toDF(*target_columns, "published")


def is_study_utility(study: Study) -> Column:
    """Return a predicate matching conformed rows reported by the study's utility."""
    agent = F.col("agent_name")
    # The substring check short-circuits the slower regex for most rows.
    return agent.contains(study.utility) | contains_any(agent, [study.utility])


def is_in_period(study: Study) -> Column:
    """Return a predicate matching conformed rows in the study period.

    Only the last year's file extends past the end of the study, so only its rows are checked.
    """
    cutoff = timestamp_ntz_lit(datetime.combine(study.last_day, time(23, 59, 59)))
    return (F.col("file_year") != study.last_day.year) | (F.col("started_at") <= cutoff)


def _match_layout(df: DataFrame, dataset: Dataset) -> tuple[DataFrame, Layout]:
    """Return the DataFrame with columns renamed to match its detected layout, and that layout."""
    layout = dataset.layout_of(df.columns)
    canonical_names = {
        _normalize_column_name(name): name for name in layout.columns(dataset.table)
    }
    names = [
        canonical_names.get(_normalize_column_name(name), name) for name in df.columns
    ]
    return (df if names == df.columns else df.toDF(*names)), layout


def _staging_columns(df: DataFrame, layout: Layout, table: Table) -> list[ColumnOrName]:
    source_types = dict(df.dtypes)

    def build_column(name: str, data_type: str) -> ColumnOrName:
        source = layout.fields.get(name)
        if source is None:
            return F.lit(None).cast(data_type)
        if isinstance(source, CompositeField):
            return source.joined()
        return _convert(source, source_types[source], data_type)

    return list(starmap(build_column, table.columns.items()))


def _convert(name: str, from_type: str, to_type: str) -> ColumnOrName:
    if to_type == "double":
        return parse_number(name) if from_type == "string" else finite(name)
    if from_type == to_type:
        return name
    if to_type == "bigint":
        return parse_whole_number(F.col(name).cast("string"))
    return F.col(name).try_cast(to_type)


def _normalize_column_name(column: str) -> str:
    return column.replace("_", "").lower()
