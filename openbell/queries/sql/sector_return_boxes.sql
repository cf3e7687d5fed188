-- uses: sector_boxes
SELECT * EXCLUDE (feature) FROM sector_boxes WHERE feature = 'winsorized_underpricing'
