-- uses: layout_plans
SELECT src, dest, action, skip_reason, dest_md5 FROM layout_plans WHERE tree = 'inbox' AND layout = 'lenient'
