-- The raw accommodation table under the source's CSV header.
SELECT territorio_es AS "TERRITORIO#es", territorio_en AS "TERRITORIO#en",
       territorio_code AS "TERRITORIO_CODE",
       pais_residencia_es AS "PAIS_RESIDENCIA#es", pais_residencia_en AS "PAIS_RESIDENCIA#en",
       pais_residencia_code AS "PAIS_RESIDENCIA_CODE",
       tipo_alojamiento_es AS "TIPO_ALOJAMIENTO#es", tipo_alojamiento_en AS "TIPO_ALOJAMIENTO#en",
       tipo_alojamiento_code AS "TIPO_ALOJAMIENTO_CODE",
       time_period_es AS "TIME_PERIOD#es", time_period_en AS "TIME_PERIOD#en",
       time_period_code AS "TIME_PERIOD_CODE",
       obs_value AS "OBS_VALUE",
       estado_observacion_es AS "ESTADO_OBSERVACION#es",
       estado_observacion_en AS "ESTADO_OBSERVACION#en",
       estado_observacion_code AS "ESTADO_OBSERVACION_CODE",
       confidencialidad_observacion_es AS "CONFIDENCIALIDAD_OBSERVACION#es",
       confidencialidad_observacion_en AS "CONFIDENCIALIDAD_OBSERVACION#en",
       notas_observacion AS "NOTAS_OBSERVACION"
FROM tourist_accommodations
