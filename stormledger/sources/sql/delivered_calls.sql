WITH both_layouts AS (
    SELECT
        file_year,
        dat_geracao_conjunto_dados AS published_on,
        nom_agente AS agent_name,
        num_cpf_cnpj AS agent_tax_id,
        num_ocorrencia AS occurrence_no,
        ide_conj_und_consumidoras AS set_code,
        dth_inicio_ocorrencia_aberta AS started_at,
        dsc_canal_atendimento AS channel,
        dth_fim_ocorrencia_aberta AS ended_at,
        dsc_ocorrencia_aberta AS cause_text,
        dsc_num_interrupcao AS interruption_ref,
        mda_preparo AS prep_min,
        mda_deslocamento AS travel_min,
        mda_execucao AS work_min,
        num_veiculo AS vehicle,
        cod_ibge AS municipality_code
    FROM service_calls
    UNION ALL
    SELECT
        file_year, dat_geracao_conjunto_dados, nom_agente, num_cnpj_distribuidora,
        cod_ocorrencia_emergencial, cod_conj_unid_consumidora, dth_ini_ocorrencia,
        dsc_forma_conhecimento, dth_fim_ocorrencia,
        concat(dsc_fato_gerador_origem, ';', dsc_fato_gerador_tipo, ';',
               dsc_fato_gerador_causa, ';', dsc_fato_gerador_detalhe),
        dsc_interrupcao_associada,
        if(num_tempo_preparacao SIMILAR TO pattern, TRY_CAST(num_tempo_preparacao AS DOUBLE), NULL),
        if(num_tempo_deslocamento SIMILAR TO pattern, TRY_CAST(num_tempo_deslocamento AS DOUBLE), NULL),
        if(num_tempo_execucao SIMILAR TO pattern, TRY_CAST(num_tempo_execucao AS DOUBLE), NULL),
        NULL, cod_municipio_ibge
    FROM (SELECT *, (SELECT pattern FROM numeric_text) AS pattern FROM service_calls_v2)
)
SELECT * REPLACE (
    if(isfinite(prep_min), prep_min, NULL) AS prep_min,
    if(isfinite(travel_min), travel_min, NULL) AS travel_min,
    if(isfinite(work_min), work_min, NULL) AS work_min
)
FROM both_layouts
