-- One IMO per (cleaned vessel name, voyage) from live relation rows: latest update, then greatest IMO.
WITH live AS (
    SELECT upper(trim(regexp_replace(VSL_NAME, '[\t\n\r]', '', 'g'))) AS vsl_name, VOYAGE AS voyage,
           VSL_IMO_NO, LASTUPDATEDDT
    FROM cargo_relation WHERE ISDELETED = 0 AND VSL_IMO_NO <> 'N/A'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vsl_name, voyage
                                 ORDER BY LASTUPDATEDDT DESC NULLS LAST, VSL_IMO_NO DESC) AS rn,
           count(*) OVER (PARTITION BY vsl_name, voyage) AS rows
    FROM live
)
SELECT vsl_name, voyage, VSL_IMO_NO AS vsl_imo_no, rows FROM ranked WHERE rn = 1
