-- The addresses of every extract with their region and validity flags.
WITH regions AS (
    SELECT name, unnest(string_split(members, ' ')) AS prefecture
    -- Japan's 47 prefectures by region, north to south.
    FROM (VALUES
        ('北海道', '北海道'),
        ('東北', '青森県 岩手県 宮城県 秋田県 山形県 福島県'),
        ('関東', '茨城県 栃木県 群馬県 埼玉県 千葉県 東京都 神奈川県'),
        ('中部', '新潟県 富山県 石川県 福井県 山梨県 長野県 岐阜県 静岡県 愛知県'),
        ('関西', '三重県 滋賀県 京都府 大阪府 兵庫県 奈良県 和歌山県'),
        ('中国', '鳥取県 島根県 岡山県 広島県 山口県'),
        ('四国', '徳島県 香川県 愛媛県 高知県'),
        ('九州・沖縄', '福岡県 佐賀県 長崎県 熊本県 大分県 宮崎県 鹿児島県 沖縄県')
    ) AS listed(name, members)
)
SELECT address_id, customer_id, address_type, postal_code, prefecture, city, is_default,
       format('{} {} {} {}', prefecture, city, address_line1, coalesce(address_line2, '')) AS full_address,
       coalesce(name, 'その他') AS region,
       regexp_full_match(postal_code, '\d{3}-?\d{4}') AND trim(address_line1) <> '' AND name IS NOT NULL
           AS is_valid_record,
       '' NOT IN (trim(postal_code), trim(prefecture), trim(city), trim(address_line1)) AS is_complete,
       extracted_at
FROM mall_addresses LEFT JOIN regions USING (prefecture)
