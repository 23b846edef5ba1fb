-- uses: layout_plans
SELECT src, dest, skip_reason, action FROM layout_plans WHERE tree = 'stored' AND layout = 'strict'
