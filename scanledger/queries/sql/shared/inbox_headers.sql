-- The header tags of the inbox files, by a walk over their elements. `dump` is a file in hex digits.
WITH RECURSIVE dumps AS (
    SELECT path, received_at, content, octet_length(content) AS length, hex(content) AS dump FROM inbox_files
), walk(path, position, depth, syntax, tag, value) AS (
    SELECT path, CAST(132 AS BIGINT), 0, '', '', '' FROM dumps WHERE dump[257:264] = hex('DICM')
    UNION ALL
    SELECT path,
           CASE WHEN at_pixels THEN position WHEN undefined THEN start ELSE start + size END,
           depth + CASE WHEN at_pixels THEN 0
                        WHEN undefined THEN 1
                        WHEN id IN ('FFFEE00D', 'FFFEE0DD') THEN -1
                        ELSE 0 END,
           if(id = '00020010', trimmed, syntax),
           if(depth = 0, id, ''),
           trimmed
    FROM (SELECT path, position, depth, syntax,
                 rpad(substr(dump, 2 * position + 1, 24), 24, '0') AS head,
                 head[3:4] || head[1:2] || head[7:8] || head[5:6] AS id,
                 CASE WHEN id LIKE 'FFFE%' THEN 'implicit'
                      WHEN id NOT LIKE '0002%' AND syntax = hex('1.2.840.10008.1.2') THEN 'implicit'
                      WHEN CAST(unhex(head[9:12]) AS VARCHAR) SIMILAR TO 'O[BDFLVW]|S[QV]|U[CNRTV]' THEN 'long'
                      ELSE 'short' END AS form,
                 CASE form WHEN 'implicit' THEN head[9:16] WHEN 'long' THEN head[17:24] ELSE head[13:16] || '0000' END
                     AS le,
                 CAST('0x' || le[7:8] || le[5:6] || le[3:4] || le[1:2] AS BIGINT) AS size,
                 position + if(form = 'long', 12, 8) AS start,
                 le = 'FFFFFFFF' AS undefined,
                 id = '7FE00010' AND depth = 0 AS at_pixels,
                 regexp_replace(substr(dump, 2 * start + 1, 2 * least(size, length)), '(20|00)+$', '') AS trimmed
          FROM walk JOIN dumps USING (path)
          WHERE position < length AND tag <> '7FE00010')
), parsed AS (
    SELECT path, max(syntax) AS syntax, max(position) AS stop, last(depth ORDER BY position) AS depth,
           bool_or(tag = '00080005' AND value = hex('ISO_IR 192')) AS is_utf8
    FROM walk
    GROUP BY path
), checked AS (
    SELECT * EXCLUDE (dump),
           CASE WHEN stop IS NULL THEN 'not a DICOM file'
                WHEN syntax NOT IN (hex('1.2.840.10008.1.2'), hex('1.2.840.10008.1.2.1'), '')
                    THEN 'unsupported transfer syntax'
                WHEN stop > length OR depth > 0 THEN 'cut off inside an element'
                WHEN syntax = '' THEN 'unsupported transfer syntax' END AS error
    FROM dumps LEFT JOIN parsed USING (path)
), texts AS (
    SELECT path, map(list(tag), list(
        CASE WHEN is_utf8 OR value = '' THEN decode(unhex(value))
             ELSE array_to_string([chr(CAST('0x' || b AS INTEGER)) FOR b IN regexp_extract_all(value, '..')], '') END
    )) AS tags
    FROM walk JOIN checked USING (path)
    WHERE error IS NULL AND tag IN ('00100020', '0008103E', '0020000E', '00080018', '00200013', '00280008')
    GROUP BY path
)
SELECT path, received_at, length, md5(content) AS md5, error,
       tags['00100020'] AS patient_id, tags['0008103E'] AS seriesdescription,
       tags['0020000E'] AS seriesinstanceuid, tags['00080018'] AS sopinstanceuid,
       try_cast(regexp_extract(tags['00200013'], '^ *[+-]?\d+$') AS INTEGER) AS instance_number,
       try_cast(regexp_extract(tags['00280008'], '^ *[+-]?\d+$') AS INTEGER) AS number_of_frames
FROM checked LEFT JOIN texts USING (path)
