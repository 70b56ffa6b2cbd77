FROM attributed_sales
