-- uses: blocks
SELECT sku_id, category_path FROM spine_goods
