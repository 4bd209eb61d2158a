WITH new_layout AS (
    SELECT
        *,
        if(num_nivel_tensao SIMILAR TO pattern, TRY_CAST(num_nivel_tensao AS DOUBLE), NULL) AS volts,
        [
            if(text SIMILAR TO pattern AND TRY_CAST(text AS DOUBLE) % 1 = 0, TRY_CAST(text AS BIGINT), NULL)
            FOR text IN [qtd_consumidores_afetados, qtd_consumidores_ativos, ano_competencia]
        ] AS wholes
    FROM (SELECT *, (SELECT pattern FROM numeric_text) AS pattern FROM interruptions_v2)
)
SELECT
    file_year,
    dat_geracao_conjunto_dados AS published_on,
    ide_conjunto_unidade_consumidora AS set_code,
    dsc_conjunto_unidade_consumidora AS set_name,
    dsc_alimentador_subestacao AS feeder,
    dsc_subestacao_distribuicao AS substation,
    num_ordem_interrupcao AS order_no,
    dsc_tipo_interrupcao AS interruption_type,
    ide_motivo_interrupcao AS reason_code,
    dat_inicio_interrupcao AS started_at,
    dat_fim_interrupcao AS ended_at,
    dsc_fato_gerador_interrupcao AS cause_text,
    num_nivel_tensao::DOUBLE AS voltage,
    num_unidade_consumidora AS consumers,
    num_consumidor_conjunto AS set_consumers,
    num_ano AS report_year,
    nom_agente_regulado AS agent_name,
    sig_agente AS agent_short_name,
    num_cpf_cnpj AS agent_tax_id
FROM interruptions
UNION ALL
SELECT
    file_year, dat_geracao_conjunto_dados, cod_conj_unidade_consumidora,
    dsc_conjunto_unidade_consumidora, NULL, NULL, cod_ocorrencia || '_' || cod_interrupcao,
    NULL, NULL, dat_inicio_interrupcao, dat_fim_interrupcao,
    concat(dsc_fato_gerador_origem, ' - ', dsc_fato_gerador_tipo, ' - ',
           dsc_fato_gerador_causa, ' - ', dsc_fato_gerador_detalhe),
    if(isfinite(volts), volts, NULL), wholes[1], wholes[2], wholes[3],
    nom_agente, sig_agente, num_cnpj_distribuidora
FROM new_layout
