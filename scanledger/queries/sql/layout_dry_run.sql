-- uses: layout_plans
SELECT src, dest, action, skip_reason, action = 'drop_source' AND md5 <> dest_md5 AS loses_data
FROM layout_plans
WHERE tree = 'stored' AND layout = 'lenient'
