"""Names that belong to the health-establishment registry: tables, files and columns.

Everything else in the package takes column names as parameters; this module is the one place
that knows how the registry spells them.
"""

from __future__ import annotations

# Snapshot tables carry one row set per monthly period; the others are fixed dimensions.
SNAPSHOT_TABLES = (
    "tb_estabelecimento",
    "rl_estab_serv_class",
    "rl_estab_complementar",
    "rl_estab_atend_prest_conv",
)
DIMENSION_TABLES = (
    "tb_municipio",
    "tb_estado",
    "tb_tipo_unidade",
    "tb_servico_especializado",
)

# The eight files of a monthly archive that the lake loads: bronze table name -> file name once
# the period stamp is removed.
FILE_MANIFEST = {
    "tb_estabelecimento": "tbEstabelecimento.csv",
    "rl_estab_complementar": "rlEstabComplementar.csv",
    "rl_estab_serv_class": "rlEstabServClass.csv",
    "tb_tipo_unidade": "tbTipoUnidade.csv",
    "tb_municipio": "tbMunicipio.csv",
    "rl_estab_atend_prest_conv": "rlEstabAtendPrestConv.csv",
    "tb_estado": "tbEstado.csv",
    "tb_servico_especializado": "tbServicoEspecializado.csv",
}

# Tables copied unchanged from bronze to silver; establishments and municipalities get their
# own silver jobs.
PROMOTED_TABLES = (
    "rl_estab_complementar",
    "rl_estab_serv_class",
    "tb_tipo_unidade",
    "rl_estab_atend_prest_conv",
    "tb_estado",
    "tb_servico_especializado",
)

PERIOD = "period"
LANDED_AT = "file_modified_at"
UNIT = "CO_UNIDADE"
SERVICE = "CO_SERVICO"
MUNICIPALITY = "CO_MUNICIPIO"
MANAGING_MUNICIPALITY = "CO_MUNICIPIO_GESTOR"
STATE_LETTERS = "CO_SIGLA_ESTADO"
REGION = "NO_REGIAO"
UNIT_TYPE = "CO_TIPO_UNIDADE"
UNKNOWN = "UNKNOWN"

# The 25 columns of the silver establishment table, in order.
SILVER_ESTABLISHMENT_COLUMNS = (
    "CO_UNIDADE", "CO_REGISTRO", "NO_RAZAO_SOCIAL", "NO_FANTASIA", "CO_REGIAO_SAUDE",
    "CO_MICRO_REGIAO", "CO_DISTRITO_SANITARIO", "CO_ATIVIDADE", "CO_CLIENTELA", "DT_EXPEDICAO",
    "TP_LIC_SANI", "CO_TURNO_ATENDIMENTO", "CO_ESTADO_GESTOR", "CO_MUNICIPIO_GESTOR",
    "CO_MOTIVO_DESAB", "CO_TIPO_UNIDADE", "TP_GESTAO", "CO_TIPO_ESTABELECIMENTO",
    "CO_ATIVIDADE_PRINCIPAL", "ST_CONTRATO_FORMALIZADO", "CO_TIPO_ABRANGENCIA", "ST_COWORKING",
    "NU_LATITUDE", "NU_LONGITUDE", "DT_ATUALIZACAO_ORIGEM",
)

# Attributes whose change opens a new version in the establishment history.
TRACKED_ESTABLISHMENT_COLUMNS = (
    "NO_RAZAO_SOCIAL", "NO_FANTASIA", "CO_TIPO_UNIDADE", "CO_MUNICIPIO_GESTOR",
    "NU_LATITUDE", "NU_LONGITUDE", "CO_MOTIVO_DESAB",
)

# Where the registry's monthly archives land, in an inventory of the landing area.
ARCHIVES_DIR = "/landing/registry/archives/"
